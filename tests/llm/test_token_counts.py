"""Trie counts against a plain dynamic programme for each word."""

from __future__ import annotations

import random

import pytest
import regex

from demand_analytics.llm import byte_bpe, queries, token_counts


def plain_count(word, scores):
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        best.append(min((cost - scores[word[at:end]], n + 1) for at, (cost, n) in enumerate(best) if word[at:end] in scores))
    return best[-1][1]


def test_shared_prefixes_give_the_counts_of_single_words():
    rng = random.Random(5)
    pieces = {bytes([b]) for b in range(256)} | {bytes(rng.choice(b"abc") for _ in range(rng.randint(2, 5))) for _ in range(60)}
    scores = {p: -float(rng.randint(1, 40)) for p in pieces}  # whole numbers add up exactly, so ties are real
    trie = token_counts.Trie(scores)
    for _ in range(500):
        word = bytes(rng.choice(b"abcd") for _ in range(rng.randint(0, 12)))
        assert trie.count(word) == plain_count(word, scores)


def test_texts_add_up_their_words(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "TRIE_NODES", 50)
    scores = token_counts.rank_scores(byte_bpe.read_ranks(spark, queries.vocabulary_path("byte_bpe_multi_50k.tiktoken")))
    texts = [None, "", "two words", "Ünïcode 日本語, don't!\n\n", "two words", "ab" * 200]
    rows = spark.createDataFrame([(t, "mine") for t in texts], "text string, n_tokens string")
    found = rows.select("text", token_counts.counter(scores)("text").alias("n")).collect()
    split = regex.compile(byte_bpe.SPLIT_PATTERN).findall
    assert [r.n for r in found] == [sum(plain_count(w.encode(), scores) for w in split(t or "")) for t in texts]
    assert rows.limit(0).select(token_counts.counter(scores)("text")).count() == 0
    with pytest.raises(ValueError):
        token_counts.counter({b"a": -1.0})
