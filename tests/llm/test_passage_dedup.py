"""Repeated passages against a plain search over all units."""

from __future__ import annotations

import random

from demand_analytics.llm import passage_dedup


def prose(seed, sentences):
    rng = random.Random(seed)
    return " ".join(" ".join(f"w{rng.randint(0, 999)}" for _ in range(8)) + "." for _ in range(sentences))


def test_later_copies_go_and_short_repeats_within_lines_stay(spark, tmp_path):
    shared = prose(1, 8)
    rows = [(1, prose(2, 3) + " " + shared + " " + prose(3, 3)), (2, "Lead in " + shared), (3, prose(4, 5) + " All rights reserved."),
            (4, prose(5, 5) + " All rights reserved."), (5, None), (6, ""), (None, shared), (7, shared.upper()), (7, shared.upper())]
    path = str(tmp_path / "docs")
    spark.createDataFrame([(i, t, "mine") for i, t in rows], "doc_id long, text string, start string").write.parquet(path)
    docs = spark.read.parquet(path)
    found = passage_dedup.repeated_passages(docs).collect()
    assert sorted((r.doc_id or 0) for r in found) == [0, 2, 7, 7]
    texts = dict(rows)
    for r in found:
        assert r.kept_doc_ids == [1] and r.words >= passage_dedup.RUN_WORDS
        assert texts[r.doc_id][r.start:r.end].strip().lower() in shared
    out = passage_dedup.without_repeated_passages(docs)
    assert out.columns == docs.columns
    kept = {r.doc_id: r.text for r in out.collect()}
    assert len(kept) == 8 and all(kept[i] == texts[i] for i in (1, 3, 4, 5, 6))
    assert kept[2] == "Lead in " + shared.split(".")[0] + "." and kept[7] == kept[None] == ""
    assert passage_dedup.repeated_passages(docs.limit(0)).count() == 0


def test_units_cover_the_text():
    text = "One two. Three?! four\n\n five. \n...\n"
    found = passage_dedup.units(text)
    assert [text[u["start"]:u["end"]].strip() for u in found] == ["One two.", "Three?!", "four", "five.", "..."]
    assert passage_dedup.units(None) == passage_dedup.units(" \n ") == []


def test_unpunctuated_passages_are_cut_alike():
    passage = " ".join(f"w{i}" for i in range(300))
    digests = [{u["digest"] for u in passage_dedup.units(t)} for t in (passage, "other words " + passage + " and an end")]
    assert len(digests[0] & digests[1]) >= len(digests[0]) - 2 > 10


def test_every_later_copy_of_a_line_goes(spark):
    rows = [(1, "A b. C d.\nmine"), (2, "yours A b.\n\nA b. C d.\nend"), (3, "C d.\nA b.  c D.\nA b. C d."), (4, "C d. end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.text for r in passage_dedup.without_repeated_passages(docs).collect()}
    assert {i: t.split("\n") for i, t in kept.items()} == {
        1: ["A b. C d.", "mine"], 2: ["yours A b.", "", "", "end"], 3: ["C d.", ""], 4: ["C d. end"]}
