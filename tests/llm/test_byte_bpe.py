"""Encoding against the tiktoken library and exact round trips."""

from __future__ import annotations

import hashlib
import struct

import pytest
import tiktoken

from demand_analytics.llm import byte_bpe, queries

# Made up for the test.
TEXTS = [None, "", " ", "don't stop", "  a\n\n b \t", "Ünïcode 日本語 🎉 é", "<|endoftext|>", "\x00\x01▁▁x",
         "x" * 20_000, " " * 3000 + "end", "1234567 89", "don't stop"]


@pytest.fixture(scope="module")
def ranks(spark):
    return byte_bpe.read_ranks(spark, queries.vocabulary_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoding_matches_the_library_and_decodes_exactly(spark, ranks, library):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    ids = rows.withColumn("ids", byte_bpe.encoder(ranks)("text"))
    out = ids.select("text", byte_bpe.unpack_ids("ids").alias("ids"), byte_bpe.token_count(ids.ids).alias("n"),
                     byte_bpe.decoder(ranks)("ids").alias("decoded")).collect()
    assert len(out) == len(TEXTS)
    for row in out:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert row.n == len(row.ids)
        assert bytes(row.decoded) == (row.text or "").encode()


def test_round_trip_query_on_documents(spark, odd, library):
    out = {r.doc_id: r for r in queries.byte_bpe_round_trip(spark, odd).collect()}
    for doc in queries.table(spark, odd, "documents").dropDuplicates(["doc_id"]).limit(50).collect():
        ids = library.encode_ordinary(doc.text or "")
        if (out[doc.doc_id].n_tokens, len(ids)) != (0, 0):
            assert out[doc.doc_id].ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert out[doc.doc_id].decoded_sha256 == hashlib.sha256((doc.text or "").encode()).hexdigest()


def test_vocabulary_must_be_complete(ranks):
    with pytest.raises(ValueError):
        byte_bpe.serialize_model({k: v for k, v in ranks.items() if v != 5})


def test_empty_table(spark, ranks):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert empty.select(byte_bpe.encoder(ranks)("text")).count() == 0
