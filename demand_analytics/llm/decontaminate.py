"""Benchmark decontamination with a distributed positional inverted index.

The index stores, for every segment of the corpus, the positions of each word. A segment
is a bounded run of documents, so a word that fills the corpus still has short postings
in each segment and no task gathers one word's postings. Benchmark texts are cut into
windows of consecutive words; within a segment, the offset-adjusted postings of a window's
words are intersected, starting from the rarest. What survives is an exact occurrence of
the phrase or, with ``slop``, one whose words lie at most that many places off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demand_analytics.llm.texts import blocks, numbered, stored

WINDOW_WORDS = 10

#: Characters of text in a segment of the index.
SEGMENT_CHARS = 4_000_000

#: Benchmark windows sent to the tasks in one pass over the index: with 10 words each, about 5 MB.
PASS_WINDOWS = 50_000

#: Bytes of words (digits, a-z and all of UTF-8 beyond ASCII) stay, A-Z turn into a-z, the rest separates.
WORD_BYTES = bytes(c if c in b"0123456789abcdefghijklmnopqrstuvwxyz" or c > 127 else c + 32 if c in range(65, 91) else 32
                   for c in range(256))


def words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text; none for null."""
    return (text or "").encode("utf-8").translate(WORD_BYTES).split()


def build_index(docs: DataFrame) -> DataFrame:
    """Index the whole texts of ``docs`` (``_row``, ``text``), one row for each segment.

    ``rows`` and ``n_words`` list the documents in order; ``terms``, ``counts`` and
    ``positions`` hold each word's number of postings and the postings themselves, counted
    in words from the start of the segment.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in blocks(batch.column("text"), SEGMENT_CHARS):
                rows = batch.column("_row").slice(at, len(block))
                at += len(block)
                found, n_words = [], []
                for text in block:
                    found += (own := words(text))
                    n_words.append(len(own))
                coded = pa.array(found, pa.binary()).dictionary_encode()
                codes = coded.indices.to_numpy()
                columns = [rows, n_words, coded.dictionary.cast(pa.string()), np.bincount(codes).astype("i4"),
                           np.argsort(codes, kind="stable").astype("i4")]
                kinds = [pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32()]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c, k))
                     for c, k in zip(columns, kinds)], ["rows", "n_words", "terms", "counts", "positions"])

    return docs.select("_row", "text").mapInArrow(
        index, "rows array<long>, n_words array<int>, terms array<string>, counts array<int>, positions array<int>")


class Phrases:
    """The windows of some benchmark texts, ready to be looked up in a segment."""

    def __init__(self, entries: list[tuple[int, list[str]]], window_words: int):
        owners: dict[tuple[str, ...], list[int]] = {}
        for entry, text in entries:
            for i in range(max(len(text) - window_words, 0) + 1):
                owners.setdefault(tuple(text[i:i + window_words]), []).append(entry)
        self.terms = sorted({w for phrase in owners for w in phrase})
        code = {w: i for i, w in enumerate(self.terms)}
        self.lengths = np.array([len(p) for p in owners])
        self.codes = np.full((len(owners), window_words), -1)
        for i, phrase in enumerate(owners):
            self.codes[i, :len(phrase)] = [code[w] for w in phrase]
        self.entries = [np.unique(x) for x in owners.values()]

    def search(self, terms: pa.Array, counts: np.ndarray, positions: np.ndarray,
               slop: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Phrase number, start positions and shifts; shift 0 is an exact phrase."""
        at = pc.index_in(pa.array(self.terms, pa.string()), value_set=terms).fill_null(-1).to_numpy()
        first = np.cumsum(counts) - counts
        present = ((self.codes < 0) | (at[self.codes] >= 0)).all(axis=1)
        for phrase in np.flatnonzero(present):
            own = at[self.codes[phrase, :self.lengths[phrase]]]
            rarest = np.argsort(counts[own], kind="stable")
            start = shift = None
            for offset in rarest:
                postings = positions[first[own[offset]]:first[own[offset]] + counts[own[offset]]]
                if start is None:
                    start, shift = postings - offset, np.zeros(len(postings), "i8")
                    continue
                after = np.searchsorted(postings, start + offset)
                away = np.minimum(np.abs(postings[np.minimum(after, len(postings) - 1)] - start - offset),
                                  np.abs(postings[np.maximum(after - 1, 0)] - start - offset))
                start, shift = start[away <= slop], np.maximum(shift, away)[away <= slop]
                if not len(start):
                    break
            if len(start):
                yield phrase, start, shift


def find_entries(index: DataFrame, entries: list[tuple[int, list[str]]], window_words: int = WINDOW_WORDS,
                 slop: int = 0) -> DataFrame:
    """One pass over the index: the documents in which windows of ``entries`` occur.

    Returns for each such document its ``_row``, the ``entries`` found, the ``spans`` of
    words ``[start, end)`` that matches cover, merged where they touch, and how many of the
    matched windows were exact phrases.
    """
    look = Phrases(entries, window_words)

    def matches(segment: dict) -> Iterator[dict]:
        n_words = segment["n_words"].values.to_numpy()
        ends = np.cumsum(n_words)
        found = list(look.search(segment["terms"].values, segment["counts"].values.to_numpy(),
                                 segment["positions"].values.to_numpy(), slop))
        if not found:
            return
        phrase = np.concatenate([np.full(len(s), p) for p, s, _ in found])
        start = np.concatenate([s for _, s, _ in found])
        shift = np.concatenate([s for _, _, s in found])
        end = start + look.lengths[phrase]
        doc = np.searchsorted(ends, np.maximum(start, 0), "right")
        inside = (start >= 0) & (end <= ends[np.minimum(doc, len(ends) - 1)])
        order = np.lexsort((start[inside], doc[inside]))
        phrase, start, shift, end, doc = (x[inside][order] for x in (phrase, start, shift, end, doc))
        for own in np.split(np.arange(len(doc)), np.flatnonzero(np.diff(doc)) + 1) if len(doc) else []:
            d = doc[own[0]]
            reach = np.maximum.accumulate(end[own])
            new = np.concatenate(([True], start[own][1:] > reach[:-1]))
            base = ends[d] - n_words[d]
            closes = reach[np.append(np.flatnonzero(new)[1:] - 1, len(own) - 1)]
            yield {"_row": segment["rows"].values[int(d)].as_py(),
                   "entries": np.unique(np.concatenate([look.entries[p] for p in np.unique(phrase[own])])).tolist(),
                   "spans": [{"start": int(a - base), "end": int(b - base)} for a, b in zip(start[own][new], closes)],
                   "n_phrases": int((shift[own] == 0).sum())}

    schema = pa.schema([("_row", pa.int64()), ("entries", pa.list_(pa.int64())),
                        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                        ("n_phrases", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                segment = {name: batch.column(name)[i] for name in batch.schema.names}
                yield pa.RecordBatch.from_pylist(list(matches(segment)), schema)

    return index.mapInArrow(search, "_row long, entries array<long>, spans array<struct<start:int,end:int>>, n_phrases long")


def benchmark_entries(benchmark: DataFrame) -> DataFrame:
    """The distinct word sequences of a benchmark, numbered, with the items that hold them.

    Items without words are left out; items of equal words share an entry.
    """
    cut = F.udf(lambda text: [w.decode() for w in words(text)], T.ArrayType(T.StringType())).asNondeterministic()  # so that the filter does not run it again
    items = benchmark.select("item_id", cut("text").alias("words")).where("size(words) > 0")
    return stored(items.groupBy("words").agg(F.collect_set(F.col("item_id").cast("string")).alias("items")).withColumn(
        "entry", F.monotonically_increasing_id()), "benchmark")


def _passes(entries: DataFrame, window_words: int) -> Iterator[list[tuple[int, list[str]]]]:
    """The entries in lists of about ``PASS_WINDOWS`` windows, read one list at a time."""
    held, windows = [], 0
    for row in entries.select("entry", "words").toLocalIterator():
        if held and windows + len(row.words) > PASS_WINDOWS:
            yield held
            held, windows = [], 0
        held.append((row.entry, row.words))
        windows += max(len(row.words) - window_words, 0) + 1
    if held:
        yield held


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 0) -> DataFrame:
    """Which words of each document lie in windows of benchmark items.

    ``docs`` has ``doc_id`` and ``text``, or is such a table ``numbered``; ``benchmark`` has
    ``item_id`` and ``text``. Returns one row for each row of ``docs``: ``_row`` (see ``numbered``),
    ``n_words``, ``n_hit``, ``spans`` of hit words and ``items``, the sorted item ids as
    text. Null and empty texts have no words and no hits; a null item_id is not listed.
    """
    index = stored(build_index(numbered(docs, "text")), "index", large_rows=True)
    entries = benchmark_entries(benchmark)
    found = [stored(find_entries(index, held, window_words, slop), "matches") for held in _passes(entries, window_words)]
    sizes = index.select(F.explode(F.arrays_zip("rows", "n_words")).alias("d")).select(
        F.col("d.rows").alias("_row"), F.col("d.n_words").cast("long").alias("n_words"))
    if not found:
        return sizes.select("*", F.lit(0).cast("long").alias("n_hit"),
                            F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
                            F.array().cast("array<string>").alias("items"))
    matches = found[0]
    for more in found[1:]:
        matches = matches.union(more)
    hit = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s.start, s.end - 1))))
    spans = matches.groupBy("_row").agg(F.flatten(F.collect_list("spans")).alias("spans")).select(
        "_row", "spans", F.size(hit).cast("long").alias("n_hit"))
    items = (matches.select("_row", F.explode("entries").alias("entry")).join(entries.select("entry", "items"), "entry")
             .groupBy("_row").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    return sizes.join(spans.join(items, "_row"), "_row", "left").select(
        "_row", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"), F.coalesce("items", F.array()).alias("items"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The rows in which no window of a benchmark item occurs."""
    rows = numbered(docs)
    hit = contamination(rows, benchmark, window_words).where("n_hit > 0")
    return rows.join(hit.select("_row"), "_row", "left_anti").select("_doc.*")
