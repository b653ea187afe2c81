"""Registered queries: each applies one operator to its whole table.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_analytics.llm import (alignment, byte_bpe, decontaminate, line_dedup, merkle, packing, passage_dedup, quality,
                                  simhash, token_counts, top_k, toxicity, warc, word_bpe)
from demand_analytics.llm.texts import numbered, stored
from demand_analytics.sources.tables import table_path


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def vocabulary_path(name: str) -> str:
    """A file in the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests let two runs be compared.

    A null text counts as empty: no ids and no bytes.
    """
    ranks = byte_bpe.read_ranks(spark, vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    encoded = table(spark, sf_dir, "documents").select("doc_id", byte_bpe.encoder(ranks)("text").alias("ids"))
    return encoded.select(
        F.col("doc_id").cast("long"), byte_bpe.token_count(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(byte_bpe.decoder(ranks)("ids"), 256).alias("decoded_sha256"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats ten-word windows of benchmark items, and which items."""
    docs = numbered(table(spark, sf_dir, "documents"))
    found = decontaminate.contamination(docs, table(spark, sf_dir, "benchmark"))
    return numbered(docs, "doc_id").join(found, "_row").select(
        F.col("doc_id").cast("long"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the multi-line chunks that an earlier document holds.

    ``removed`` lists the spans taken out of the original text and whose copy stays.
    """
    return line_dedup.without_repeated_chunks(table(spark, sf_dir, "documents"), removed="removed").select(
        "doc_id", "text", "removed")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth embedding.

    Components count as whole numbers of 1/1024. Vectors that are null or hold null or
    non-finite components take no part, nor do rows without an id.
    """
    usable = "vec_id is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    vectors = table(spark, sf_dir, "embeddings").where(usable).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    return top_k.top_k(vectors, vectors.where("vec_id % 100 = 0"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest doc_id that links of near copies reach."""
    docs = table(spark, sf_dir, "documents")
    prints = stored(docs.select(F.col("doc_id").cast("long"), simhash.fingerprints()("text").alias("fingerprint")),
                    "fingerprints")
    return simhash.near_duplicates(prints).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def training_labels(spark: SparkSession, sf_dir: str, label: str, folds: int, held_out: int) -> DataFrame:
    """Labels outside the held-out fold, as ``doc_id`` and ``label``."""
    return table(spark, sf_dir, "labels").where(fold("doc_id", folds) != held_out).select("doc_id", F.col(label).alias("label"))


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document; fold 0 of 5 is held out of the training labels."""
    docs = table(spark, sf_dir, "documents")
    weights = toxicity.fit(docs, training_labels(spark, sf_dir, "toxic", 5, 0))
    return docs.select(F.col("doc_id").cast("long"), (fold("doc_id", 5) == 0).alias("held_out"),
                       toxicity.scorer(weights)("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document from its text and recorded length; fold 1 of 3 is held out of the training labels."""
    docs = table(spark, sf_dir, "documents")
    machine = quality.fit(docs, training_labels(spark, sf_dir, "quality", 3, 1), metadata=["n_chars"])
    return docs.select(F.col("doc_id").cast("long"), (fold("doc_id", 3) == 1).alias("held_out"),
                       quality.scorer(machine)("text", quality.metadata_values(["n_chars"])).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def unigram_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of tokens of every document under a unigram vocabulary."""
    ranks = byte_bpe.read_ranks(spark, vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    count = token_counts.counter(token_counts.rank_scores(ranks))
    return table(spark, sf_dir, "documents").select("doc_id", count("text").alias("n_tokens"))


def page_derivatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Metadata and plain-text WARC records of every crawled page."""
    return warc.derivatives(warc.responses(table(spark, sf_dir, "pages")))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every passage that an earlier document holds, with its place and whose copy stays."""
    return passage_dedup.repeated_passages(table(spark, sf_dir, "documents")).drop("_row")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as unpadded sequences of power-of-two lengths, at most 4096 tokens each.

    Every piece fills a sequence of its own, so its offset there is 0. Token 2 ends a document.
    """
    with open(vocabulary_path("word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    pieces = packing.sequences(table(spark, sf_dir, "documents"), lambda: word_bpe.WordBpe(definition).encode, end_id=2)
    return pieces.select(F.col("doc_id").cast("long"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", F.lit(0).cast("long").alias("offset"))


def manifest_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a Merkle manifest of the documents and check every one of them against it.

    To show that the check works, every document with an even checksum of its id is taken as
    it would be without its line breaks; those that had any no longer lead to the root.
    """
    fields = ("doc_id", "source", "lang", "n_chars")
    text = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    entries = table(spark, sf_dir, "documents").select(
        F.col("doc_id").cast("long"), "source", merkle.digest(*map(F.col, fields), F.col("text")).alias("leaf"),
        merkle.digest(*map(F.col, fields), text).alias("now"))
    manifest = merkle.build(entries, source="source", order="doc_id", leaf="leaf")
    root = F.lit(manifest.root)
    return merkle.proofs(manifest, "now", keep=["doc_id"]).select(
        "entry.doc_id", "leaf", "subroot", root.alias("root"), F.sha2(F.lower(F.hex("proof")), 256).alias("proof_sha256"),
        F.col("folded").alias("folded_root"), (F.col("folded") == root).alias("verified"))


def tokenizer_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far a byte-level vocabulary and a sentencepiece model cut every document alike."""
    with open(vocabulary_path("byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    with open(vocabulary_path("piece_bpe_32k.model"), "rb") as f:
        model = f.read()

    def both() -> tuple[alignment.Tokens, alignment.Tokens]:
        return alignment.byte_level_tokens(definition), alignment.piece_tokens(model)

    documents = alignment.aligned(table(spark, sf_dir, "documents"), both)
    n_ids = tuple(len(t.token_bytes) for t in both())
    return alignment.summary(documents, n_ids).withColumn("doc_id", F.col("doc_id").cast("long"))
