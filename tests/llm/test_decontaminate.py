"""Phrase hits against a plain search, proximity matches and repeated benchmark texts."""

from __future__ import annotations

import random

from demand_analytics.llm import decontaminate

VOCABULARY = [f"w{i}" for i in range(30)] + ["the"] * 20


def plain_search(text, items, n=10):
    words = [w.decode() for w in decontaminate.words(text)]
    hit, found = set(), set()
    for item, item_text in items:
        own = [w.decode() for w in decontaminate.words(item_text)]
        for i in range(max(len(own) - n, 0) + 1 if own else 0):
            window = own[i:i + n]
            for j in range(len(words) - len(window) + 1):
                if words[j:j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_hits_match_a_plain_search(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(decontaminate, "PASS_WINDOWS", 40)
    monkeypatch.setattr(decontaminate, "SEGMENT_CHARS", 3000)
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choice(VOCABULARY) for _ in range(n))
    items = [(i, say(rng.choice([3, 9, 10, 14, 25]))) for i in range(30)] + [(90, None), (91, " ., "), (92, "the"), (10, "w1, W2")]
    items += [(93, items[4][1].upper()), (None, items[5][1])]
    texts = [say(rng.randint(0, 60)) + " " + (rng.choice(items)[1] or "") + " -- " + say(5) for _ in range(60)]
    texts += [None, "", "The!", texts[0], items[4][1], " ".join(items[6][1].split()[1:])]
    path = str(tmp_path / "docs")
    spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string").write.parquet(path)
    docs = spark.read.parquet(path)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    out = decontaminate.contamination(docs, benchmark).join(decontaminate.numbered(docs, "doc_id"), "_row").collect()
    assert len(out) == len(texts)
    named = [(i, t) for i, t in items if i is not None]
    for r in out:
        n_words, n_hit, found = plain_search(texts[r.doc_id], named)
        assert (r.n_words, r.items) == (n_words, found)
        assert r.n_hit == plain_search(texts[r.doc_id], items)[1] == len({w for s in r.spans for w in range(s.start, s.end)})
    clean = {r.doc_id for r in out if r.n_hit == 0}
    kept = decontaminate.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == clean
    assert decontaminate.without_contaminated(docs, benchmark.limit(0)).count() == len(texts)
    assert decontaminate.contamination(docs.limit(0), benchmark).count() == 0


def test_proximity_allows_shifted_words(spark, tmp_path):
    path = str(tmp_path / "docs")
    spark.createDataFrame([(1, "a b c d e f"), (2, "a b x c d e f"), (3, "f e d c b a")], "doc_id long, text string").write.parquet(path)
    docs = spark.read.parquet(path)
    item = spark.createDataFrame([(7, "a b c d")], "item_id long, text string")
    hits = lambda slop: sum(r.n_hit > 0 for r in decontaminate.contamination(docs, item, slop=slop).collect())
    assert (hits(0), hits(1)) == (1, 2)
