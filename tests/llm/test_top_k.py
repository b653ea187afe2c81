"""Exact search against a full comparison of small built vectors."""

from __future__ import annotations

import random

from demand_analytics.llm import top_k


def brute_force(vectors, queries, k):
    out = []
    for q, a in queries:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), v) for v, b in vectors if v != q)
        out += [(q, i + 1, v, -s) for i, (s, v) in enumerate(scores[:k])]
    return sorted(out)


def test_matches_brute_force_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(top_k, "PASS_QUERIES", 7)
    rng = random.Random(2)
    vectors = [(i, [rng.randint(-50, 50) for _ in range(8)]) for i in range(300)]
    vectors += [(300 + i, vectors[3][1]) for i in range(40)] + [(400, []), (401, [1, 2]), (402, [0] * 8), (403, [5] * 12)]
    vectors += [(404, [-2 ** 40] * 8)]
    queries = [v for v in vectors if v[0] % 20 == 0 or v[0] > 400]
    schema = "vec_id long, vector array<long>, score string"
    table = spark.createDataFrame([(*v, "x") for v in vectors], schema).repartition(5)
    asked = spark.createDataFrame([(*v, "x") for v in queries], schema)
    for k, lists in ((10, 2), (1, 3), (500, 2)):
        found = sorted(tuple(r) for r in top_k.top_k(table, asked, k, lists).collect())
        assert found == brute_force(vectors, queries, k)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, vector array<long>")
    one = spark.createDataFrame([(1, [1, 2])], "vec_id long, vector array<long>")
    assert top_k.top_k(empty, empty).count() == top_k.top_k(one, one).count() == top_k.top_k(empty, one).count() == 0
