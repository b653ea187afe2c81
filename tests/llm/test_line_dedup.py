"""Chunk boundaries, removals and kept first occurrences on small built documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from demand_analytics.llm import line_dedup


def lines(seed, n):
    rng = random.Random(seed)
    return [" ".join(rng.choice("alpha beta gamma delta epsilon zeta eta".split()) for _ in range(6)) + f" {rng.random()}"
            for _ in range(n)]


@pytest.fixture
def write(spark, tmp_path):
    def store(rows, schema="doc_id long, text string, n_chars long, _spans string"):
        path = str(tmp_path / f"docs{random.random()}")
        spark.createDataFrame(rows, schema).write.parquet(path)
        return spark.read.parquet(path)
    return store


def test_boundaries_follow_the_content():
    passage = lines(1, 40)
    plain = "\n".join(passage)
    moved = "\n".join(lines(2, 7) + passage + lines(3, 5))
    texts = lambda t: {t[c["start"]:c["end"]] for c in line_dedup.chunks(t)}
    assert len(texts(plain) & texts(moved)) >= len(texts(plain)) - 3
    assert line_dedup.chunks(None) == line_dedup.chunks("") == line_dedup.chunks("one line") == []
    assert line_dedup.chunks("\n\n \n\n") == []


def test_repeats_go_and_the_first_stays(write):
    shared = lines(5, 30)
    rows = [(2, "\n".join(lines(6, 3) + shared)), (1, "\n".join(shared)), (3, "\n".join(shared)), (4, "\n".join(lines(7, 9))),
            (5, None), (6, ""), (None, "\n".join(shared)), (3, "\n".join(shared))]
    docs = write([(i, t, len(t or ""), "kept") for i, t in rows])
    out = line_dedup.without_repeated_chunks(docs)
    assert out.columns == docs.columns
    found = out.collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found if r.doc_id not in (3, None)}
    assert by_id[1].text == "\n".join(shared) and by_id[4].text == rows[3][1]
    assert by_id[5].text is None and by_id[6].text == ""
    assert by_id[2].text.startswith("\n".join(lines(6, 3))) and len(by_id[2].text) < len(rows[0][1]) / 2
    assert by_id[2].n_chars == len(by_id[2].text) and by_id[2]._spans == "kept"
    assert [r.text for r in found if r.doc_id in (3, None)] == ["", "", ""]


def test_removed_spans_are_the_missing_text(write):
    shared = lines(8, 12)
    rows = [(i, "\n".join(lines(10 + i, i) + shared + lines(20 + i, 2))) for i in range(5)]
    docs = write([(i, t, None, None) for i, t in rows])
    for r in line_dedup.without_repeated_chunks(docs, removed="removed").collect():
        text, at = rows[r.doc_id][1], 0
        rest = ""
        for s in r.removed:
            assert s.kept_doc_id == 0 and text[s.start:s.end] in rows[0][1]
            rest, at = rest + text[at:s.start], s.end + 1
        assert r.text == rest + text[at:]


def test_empty_table(write):
    docs = write([(1, "a\nb", 3, None)]).limit(0)
    assert line_dedup.without_repeated_chunks(docs).count() == 0


@pytest.mark.parametrize("gap", ["\n", "\n\n", "\n \n\n"])
def test_short_passages_go_whole(write, gap):
    passages = {n: gap.join(lines(30 + n, n)) for n in range(2, 7)}
    first = [(n, gap.join([*lines(40 + n, n % 3 + 1), p, *lines(50 + n, 2)])) for n, p in passages.items()]
    around = {n: (gap.join(lines(60 + n, n % 2 + 1)) + gap, gap + gap.join(lines(70 + n, 3))) for n in passages}
    later = [(100 + n, around[n][0] + p + around[n][1]) for n, p in passages.items()]
    copies = [(200 + n, p) for n, p in passages.items()]
    docs = write([(i, t, None, None) for i, t in first + later + copies])
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_chunks(docs).collect()}
    assert found == dict(first) | {100 + n: a + b[1:] for n, (a, b) in around.items()} | {200 + n: "" for n in passages}


def test_runs_of_one_line_keep_their_first_two(write):
    docs = write([(1, "\n".join("aaaab"), None, None), (2, "a\na\nc", None, None), (3, "c\nb\na", None, None)])
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_chunks(docs).collect()}
    assert found == {1: "a\na\nb", 2: "c", 3: "c\nb\na"}


def without_earlier_pairs(texts):
    """Each text without the lines of any two neighbouring lines that stand at an earlier place."""
    first, out = {}, []
    for t, text in enumerate(texts):
        own = text.split("\n")
        gone = set()
        for i in range(len(own) - 1):
            seen, at = first.setdefault((own[i], own[i + 1]), (t, i))
            if (seen, at) != (t, i):
                gone |= {i, i + 1} - ({at, at + 1} if seen == t else set())
        out.append([line for i, line in enumerate(own) if i not in gone])
    return out


def test_agrees_with_a_search_of_every_pair_of_lines(write):
    rng = random.Random(11)
    texts = []
    for _ in range(300):
        own = [rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 3) for _ in range(rng.randint(1, 12))]
        if texts and rng.random() < 0.6:
            source = rng.choice(texts).split("\n")
            at = rng.randrange(len(source))
            own[rng.randint(0, len(own)):0] = source[at:at + rng.randint(1, 30)]
        texts.append("\n".join(own))
    texts.append("\n".join(["again"] * 200 + lines(80, 300) + ["again"] * 70))  # longer than any chunk
    texts.append("\n".join(lines(81, 1) + lines(80, 300)))
    docs = write([(i, t, None, None) for i, t in enumerate(texts)])
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_chunks(docs).collect()}
    for i, rest in enumerate(without_earlier_pairs(texts)):
        assert [line for line in found[i].split("\n") if line] == rest, i


def test_most_of_a_copy_goes_by_whole_chunks():
    passage = "\n".join(lines(90, 200))
    digests = {c["digest"] for c in line_dedup.chunks(passage) if c["lines"] > 1}
    moved = line_dedup.chunks("\n".join(lines(91, 3)) + "\n" + passage)
    assert sum(c["lines"] for c in moved if c["digest"] in digests) > 140


def test_texts_are_cut_into_chunks_once(write):
    cut = write([(1, "a\nb", 3, "kept")]).select("doc_id", line_dedup.chunk_spans("text").alias("chunks")).select("doc_id", F.inline("chunks"))
    assert cut._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_texts_without_repeats_are_not_shuffled(spark, tmp_path):
    shared = lines(90, 12)
    rows = [(i, "\n".join(lines(100 + i, 3) + (shared if i % 70 == 5 else []))) for i in range(300)]
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / "docs"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = line_dedup.without_repeated_chunks(spark.read.parquet(str(tmp_path / "docs"))).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(r.doc_id for r in found) == list(range(300))
    whole = [r.doc_id for r in found if r.text == rows[r.doc_id][1]]
    assert [i for i in whole if i != 5] == [i for i in range(300) if i % 70 != 5]  # in the order of the file
    assert 5 in whole and all(shared[5] not in r.text for r in found if r.doc_id % 70 == 5 and r.doc_id != 5)
