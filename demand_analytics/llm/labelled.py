"""Bounded training samples and word features that the text classifiers share."""

from __future__ import annotations

import re
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier is fitted on; about so many are drawn where there are more.
SAMPLE_ROWS = 20_000

letters = re.compile(r"[^\W\d_]+").findall


def sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, *more: Column) -> DataFrame:
    """``text`` and ``label`` of labelled documents, and ``more`` columns, about ``rows`` documents at most.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); rows where either is null are left
    out. The draw hashes the doc_id, so it takes the same documents every time. As the
    drawn labels are bounded, they go to the documents by broadcast.
    """
    known = labels.where("doc_id is not null and label is not null").dropDuplicates(["doc_id"])
    share = min(1.0, rows / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)
    return own.join(F.broadcast(drawn.select("doc_id", F.col("label").cast("int").alias("label"))), "doc_id").drop("doc_id")


def bucket(term: str, buckets: int) -> int:
    """The feature number of a word or pattern."""
    return crc32(term.encode("utf-8")) % buckets
