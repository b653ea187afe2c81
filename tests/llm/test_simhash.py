"""Fingerprints, links and components against brute force on small built inputs."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from demand_analytics.llm import simhash


def slow_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints, radius):
    label = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= radius and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def near_prints(seed, n):
    """Fingerprints that wander a few bits at a time, so that chains and dense groups arise."""
    rng = random.Random(seed)
    prints = [rng.getrandbits(64) for _ in range(4)]
    while len(prints) < n:
        x = rng.choice(prints)
        for _ in range(rng.randint(1, 7)):
            x ^= 1 << rng.randrange(64)
        prints.append(x)
    return list(dict.fromkeys(prints))


def test_fingerprint_of_odd_texts():
    for text in [None, "", " \t\n", "One", "a b c", "A b C d", "É a b c d e", "x y " * 5000, "a b c d a b c d a"]:
        assert simhash.fingerprint(text) % 2 ** 64 == slow_fingerprint(text)


@settings(max_examples=40, deadline=None)
@given(st.integers(0, 10 ** 6), st.integers(2, 120))
def test_bk_trees_connect_what_links_connect(seed, n):
    prints = near_prints(seed, n)
    links = simhash.forest_links(np.zeros(len(prints), "i8"), np.array(prints, "u8"), 4)
    assert simhash._least_labels(len(prints), *links).tolist() == slow_components(prints, 4)


def test_components_across_shards(spark):
    prints = near_prints(7, 300)
    rows = [(i, p - 2 ** 64 if p >> 63 else p, "x") for i, p in enumerate(prints)]
    rows += [(1000 + i, p, "copy") for i, p, _ in rows[:20]] + [(None, rows[0][1], "no id"), (None, 12345, "alone")]
    table = spark.createDataFrame(rows, "doc_id long, fingerprint long, component_id string")
    found = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(table).collect()}
    label = slow_components(prints, 4)
    for i, p, _ in rows[:len(prints)]:
        assert found[i, p] == label[i]
    assert all(found[1000 + i, rows[i][1]] == label[i] for i in range(20))
    assert found[None, rows[0][1]] == label[0] and found[None, 12345] is None


def test_one_document_of_each_group_stays(spark, tmp_path):
    long_text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, long_text, 1), (3, long_text + " end", 2), (9, "something else entirely here", 3), (9, "something else entirely here", 3),
            (7, None, 4), (8, "", 5), (None, "no id at all in this row", 6)]
    spark.createDataFrame(rows, "doc_id long, text string, _fingerprint int").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r._fingerprint for r in kept.collect()) == [2, 3, 4, 6]
    assert simhash.keep_one_of_each_group(docs.limit(0)).count() == 0
