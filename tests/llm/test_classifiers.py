"""Held-out accuracy of the toxicity and quality scores, and their odd inputs."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from demand_analytics.llm import quality, queries, toxicity


def area_under_curve(rows, label):
    positive = [r.score for r in rows if r[label] == 1]
    negative = [r.score for r in rows if r[label] == 0]
    return np.mean([(p > n) + (p == n) / 2 for p in positive for n in negative])


@pytest.mark.parametrize("query, label, least", [(queries.toxicity_scores, "toxic", 0.9), (queries.quality_scores, "quality", 0.95)])
def test_held_out_documents_are_ranked(spark, data_root, query, label, least):
    folder = os.path.join(data_root, "sf0.1")
    scored = query(spark, folder).where("held_out").join(queries.table(spark, folder, "labels"), "doc_id").collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored)
    assert area_under_curve(scored, label) > least
    assert np.mean([r.predicted == r[label] for r in scored]) > 0.95


def test_label_model_finds_voters_and_their_dependence():
    rng = random.Random(4)
    counts, toxic_marks = {}, []
    for _ in range(20_000):
        toxic = rng.random() < 0.2
        marks = [rng.random() < (0.6 if toxic else 0.02) for _ in range(2 * toxicity.VOTERS)]
        if toxic:
            marks[1] = marks[0]  # two voters that always agree on toxic texts
        key = sum(m << i for i, m in enumerate(marks))
        counts[key] = counts.get(key, 0) + 1
        toxic_marks.append((toxic, key))
    model = toxicity.LabelModel(counts)
    assert abs(model.prior[1] - 0.2) < 0.02
    assert np.abs(model.accuracy[1] - 0.6).max() < 0.05 and np.abs(model.accuracy[0] - 0.02).max() < 0.01
    assert model.parent[1] == 0
    assert np.mean([(model.probability(k) > 0.5) == t for t, k in toxic_marks[:2000]]) > 0.97


def test_pairs_are_summed_in_linear_time_exactly():
    rng = np.random.default_rng(0)
    width, n = quality.BUCKETS + len(quality.STRUCTURE), len(quality.STRUCTURE)
    machine = quality.Machine(0.1, rng.normal(size=width), rng.normal(size=(width, 3)), np.zeros(n), np.ones(n))
    at, value = quality.features("one two, two\nthree", [], quality._Numbers())
    pairs = sum(machine.factors[at[i]] @ machine.factors[at[j]] * value[i] * value[j] for i in range(len(at)) for j in range(i))
    assert np.isclose(machine.score(at, value), 1 / (1 + np.exp(-(0.1 + machine.linear[at] @ value + pairs))))


def test_metadata_alone_can_tell_quality(spark):
    rows = [(i, "same text", None if i % 10 == 0 else 1 + i % 2 * 50, i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links int, label int")
    machine = quality.fit(docs.drop("label"), docs.select("doc_id", "label"), metadata=["links"])
    out = docs.where("links is not null").select("label", quality.scorer(machine)("text", quality.metadata_values(["links"])).alias("p"))
    assert {(r.label, r.p >= 0.5) for r in out.collect()} == {(0, False), (1, True)}


# Made up for the test.
TEXTS = [(1, None), (2, ""), (3, "You IDIOT, you clown"), (4, "word " * 50_000), (None, "no id"), (3, "You IDIOT, you clown")]


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").selectExpr("*", "'mine' as score")
    for labels in ([], [(1, 0), (2, None), (None, 1)], [(3, 1), (3, 1), (1, 0)]):
        known = spark.createDataFrame(labels, "doc_id long, label int")
        scores = [toxicity.scorer(toxicity.fit(docs, known))("text"),
                  quality.scorer(quality.fit(docs, known, ["doc_id"]))("text", quality.metadata_values(["doc_id"]))]
        for score in scores:
            out = docs.select("*", score.alias("p")).collect()
            assert len(out) == len(TEXTS) and all(0 <= r.p <= 1 and r.score == "mine" for r in out)
    assert toxicity.without_toxic(docs.limit(0), {"": 0.0}).count() == 0


def test_rare_toxicity_is_found(spark, tmp_path):
    rng = random.Random(9)
    common, rude = [f"word{c}" for c in "abcdefghijklmnopqrst"], ["zork", "blim", "quax", "frob", "snig", "drub"]  # made up
    texts = [(i, int(i % 100 == 0)) for i in range(4000)]
    say = lambda toxic: rng.sample(rude, 3) if toxic else [w for w in rude if rng.random() < 0.003]
    rows = [(i, " ".join([*rng.choices(common, k=12), *say(toxic)]), toxic) for i, toxic in texts]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    weights = toxicity.fit(labelled.select("doc_id", "text"), labelled.select("doc_id", "label"))
    scored = labelled.select("label", toxicity.scorer(weights)("text").alias("score")).collect()
    assert np.mean([r.score >= 0.5 for r in scored if r.label]) > 0.9
    assert np.mean([r.score >= 0.5 for r in scored if not r.label]) < 0.005
