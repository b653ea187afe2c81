"""Prepare a text corpus for training: filter, deduplicate, decontaminate, encode.

Each stage takes the session, the documents that the stage before kept, and the folder of
the other tables. Its result is written and read again, so a lost executor never repeats
an earlier stage. All stages but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demand_analytics.llm import byte_bpe, decontaminate, line_dedup, queries, simhash, toxicity
from demand_analytics.llm.texts import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weakly supervised classifier does not reject."""
    return toxicity.without_toxic(docs, toxicity.fit(docs, queries.training_labels(spark, sf_dir, "toxic", 5, 0)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the multi-line chunks that an earlier document holds."""
    return line_dedup.without_repeated_chunks(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten-word window with a benchmark item."""
    return decontaminate.without_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids of each document."""
    ranks = byte_bpe.read_ranks(spark, queries.vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    ids = docs.select("doc_id", "lang", "source", byte_bpe.encoder(ranks)("text").alias("ids"))
    return ids.withColumn("n_tokens", byte_bpe.token_count(ids.ids))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
