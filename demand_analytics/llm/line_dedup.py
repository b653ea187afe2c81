"""Removal of repeated runs of lines by content-defined chunks.

A hash that rolls over the hashes of two neighbouring lines picks where a chunk ends, so
chunks follow the content and are the same wherever a passage stands. Chunks of several
lines that occur more than once in the corpus are compared character by character with
their earliest occurrence and removed.

The ends of a repeated passage, and passages too short to hold a whole chunk, are matched
line by line: of the chunks that stay, and across the borders of all, every two
neighbouring lines are looked up and compared in the same way. Together this removes every
run of two or more lines that an earlier text holds. A line that repeats without a
neighbour stays.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demand_analytics.llm.texts import by_blocks, marked, numbered, stored

#: Lines with text in a chunk: on average, and at most.
MEAN_LINES, MAX_LINES = 4, 64

#: Odd multiplier of the rolling hash, 2**64 divided by the golden ratio.
FACTOR = 0x9E3779B97F4A7C15

SPAN = [T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("digest", T.LongType())]
PAIRS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("digest", pa.int64())]))
CHUNKS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("digest", pa.int64()), ("lines", pa.int32()),
                             ("pairs", PAIRS)]))


def signed(digest: int) -> int:
    """The low 64 bits as a signed number."""
    digest &= 2**64 - 1
    return digest - (digest >> 63 << 64)


def chunks(text: str | None) -> list[dict]:
    """The chunks of a text as character spans with a 64-bit digest and their number of lines.

    ``pairs`` holds the span and digest of every two neighbouring lines of which the second
    lies in the chunk. Spans end before their last line break and hold the blank lines
    between their lines. Lines end at ``\\n`` alone; blank ones don't count. A text of one
    line has no chunks.
    """
    import xxhash

    found, chunk, at, last = [], None, 0, None
    for line in (text or "").split("\n"):
        end = at + len(line)
        if line and not line.isspace():
            own = step = xxhash.xxh64_intdigest(line.encode())
            if last:
                start, stop, before = last
                if at > stop + 1:
                    step += xxhash.xxh64_intdigest(text[stop:at].encode())
                rolled = before * FACTOR + step & 2**64 - 1
            if chunk:
                chunk["digest"] = signed(chunk["digest"] * FACTOR + step)
            else:
                chunk = {"start": at, "digest": signed(FACTOR + own), "lines": 0, "pairs": []}
                found.append(chunk)
            chunk["end"] = end
            chunk["lines"] += 1
            if last:
                chunk["pairs"].append({"start": start, "end": end, "digest": signed(rolled)})
                if rolled < 2**64 // MEAN_LINES or chunk["lines"] == MAX_LINES:
                    chunk = None
            last = at, end, own
        at = end + 1
    return [c for c in found if c["pairs"]]


@F.arrow_udf(T.ArrayType(T.StructType([*SPAN, T.StructField("lines", T.IntegerType()),
                                       T.StructField("pairs", T.ArrayType(T.StructType(SPAN)))])))
def chunk_spans(texts: pa.Array) -> pa.Array:
    return by_blocks(lambda block: [chunks(t) for t in block], texts, CHUNKS)


# Unfolding the chunks implies a filter on them, for which Spark would cut a deterministic function's texts a second time.
chunk_spans = chunk_spans.asNondeterministic()


@F.arrow_udf(T.ArrayType(T.StringType()))
def cut_out(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The text of each span."""
    return pa.array(([t[s["start"]:s["end"]] for s in own.as_py()] for t, own in
                     ((text.as_py(), own) for text, own in zip(texts, spans))), pa.list_(pa.string()))


@F.arrow_udf(T.StringType())
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The text without the lines of its spans."""

    def rest(text: str, own: list[dict]) -> str:
        kept, at = [], 0
        for span in sorted(own, key=lambda s: s["start"]):
            kept.append(text[at:span["start"]])
            at = span["end"] + 1
        return "".join([*kept, text[at:]])

    return pa.array((rest(text.as_py(), own.as_py()) for text, own in zip(texts, spans)), pa.string())


def disjoint(repeats: list[dict]) -> list[dict]:
    """The lines that the repeated chunks of one text cover, as spans that do not overlap.

    Each repeat has ``start``, ``end``, ``kept_row`` and ``kept_start``, the place of its
    earliest copy. Where a chunk overlaps that copy, as in a run of equal lines, the copy's
    lines stay. Every span is one stretch of text in the document that ``repeat``, the
    place of a repeat in the list, names.
    """
    found, last = [], None
    for i in sorted(range(len(repeats)), key=lambda i: repeats[i]["start"]):
        own = repeats[i]
        start, end, source = own["start"], own["end"], (own["kept_row"], own["start"] - own["kept_start"])
        if own["overlaps"]:
            start = max(start, own["kept_start"] + end - start + 1)
        if found and start <= found[-1]["end"]:
            if source == last:
                found[-1]["end"] = end
                continue
            start = found[-1]["end"] + 1
        found.append({"start": start, "end": end, "repeat": i})
        last = source
    return found


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField(n, T.IntegerType()) for n in ("start", "end", "repeat")])))
def disjoint_spans(repeats: pa.Array) -> pa.Array:
    return pa.array((disjoint(r.as_py()) for r in repeats),
                    pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "end", "repeat")])))


def earliest(spans: DataFrame, name: str) -> DataFrame:
    """The first place of every digest that occurs more than once.

    Occurrences rank by doc_id, rows without one last, then by row and place.
    """
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row", "start")
    return stored(spans.groupBy("digest").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1").select(
        "digest", F.col("first.doc_id").alias("kept_doc_id"), F.col("first._row").alias("kept_row"),
        F.col("first.start").alias("kept_start")), name)


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """The lines of each text that repeat earlier ones, after comparing their texts.

    Returns ``_row`` (see ``numbered``) and ``spans`` of ``start``, ``end`` and
    ``kept_doc_id``, the document with the earliest copy (see ``earliest``). Spans of one
    digest whose texts differ all stay.
    """
    docs = numbered(docs)
    cut = stored(numbered(docs, "doc_id", "text").select("_row", "doc_id", chunk_spans("text").alias("chunks")).select(
        "_row", "doc_id", F.inline("chunks")), "chunks")
    kept = earliest(cut.where("lines > 1"), "repeated-chunks")
    stays = (F.col("_row") == F.col("kept_row")) & (F.col("start") == F.col("kept_start"))
    # The first copy of a chunk holds the first copies of its pairs, so later copies need only the pair at their border.
    pairs = stored(cut.join(kept, "digest", "left").select("_row", "doc_id", F.inline(
        F.when(~stays, F.filter("pairs", lambda p: p.start < F.col("start"))).otherwise(F.col("pairs")))), "line-pairs")
    found = cut.drop("lines", "pairs").join(kept, "digest").unionByName(pairs.join(earliest(pairs, "repeated-pairs"), "digest"))
    spans = stored(found.groupBy("_row").agg(F.collect_list(F.struct(
        "start", "end", "digest", "kept_doc_id", "kept_row", "kept_start", stays.alias("stays"))).alias("spans")), "repeated-spans")
    texts = stored(
        marked(numbered(docs, "text"), spans).where("_marked").join(spans, "_row")
        .select("_row", "spans", cut_out("text", F.transform("spans", lambda s: F.struct(s.start, s.end))).alias("texts"))
        .select("_row", F.inline(F.arrays_zip("spans", "texts"))).select("_row", "spans.*", F.col("texts").alias("chunk")),
        "repeated-texts")
    original = texts.where("stays").select("digest", F.col("chunk").alias("original"))
    repeats = texts.where("not stays").join(original, "digest").where("chunk = original").groupBy("_row").agg(
        F.collect_list(F.struct("start", "end", "kept_doc_id", "kept_row", "kept_start",
                                (F.col("_row") == F.col("kept_row")).alias("overlaps"))).alias("repeats"))
    places = F.transform("repeats", lambda r: F.struct(r.start, r.end, r.kept_row, r.kept_start, r.overlaps))
    return repeats.select("_row", "repeats", disjoint_spans(places).alias("spans")).select("_row", F.transform(
        "spans", lambda s: F.struct(s.start.alias("start"), s.end.alias("end"),
                                    F.col("repeats")[s["repeat"]]["kept_doc_id"].alias("kept_doc_id"))).alias("spans"))


def without_repeated_chunks(docs: DataFrame, removed: str | None = None) -> DataFrame:
    """The documents of a stored table with repeated multi-line chunks taken out.

    Every row stays, with all its columns; a text may become empty. ``n_chars``, where the
    table has it, follows the new text. ``removed`` names an extra column for the spans
    taken out of the original text (empty where there are none).
    """
    numbers = numbered(docs)
    # Stored, so that no task runs the Python workers of both steps at once.
    spans = stored(repeated_chunks(numbers).withColumnRenamed("spans", "_spans"), "repeated-lines")
    found, rows = F.col("_spans").isNotNull(), marked(numbers, spans)
    cut = without_spans("_doc.text", F.transform("_spans", lambda s: F.struct(s.start, s.end)))
    whole = rows.where("not _marked").select("_doc", F.lit(None).cast(spans.schema["_spans"].dataType).alias("_spans"),
                                             F.col("_doc.text").alias("_text"))
    rows = whole.union(rows.where("_marked").join(spans, "_row").select("_doc", "_spans", cut.alias("_text")))
    new = {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        new["n_chars"] = F.when(found, F.length("_text").cast(kind)).otherwise(F.col("_doc.n_chars"))
    if removed:
        new[removed] = F.coalesce("_spans", F.array())
    return rows.select(*[new.pop(c, F.col("_doc").getField(c)).alias(c) for c in docs.columns],
                       *[column.alias(c) for c, column in new.items()])
