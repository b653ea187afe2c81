"""Removal of passages that repeat across a corpus, by hashing lines and sentences.

A text is cut into units at line breaks and sentence ends; where these are far apart, words
chosen by their own hash end a unit, so a passage is cut alike wherever it stands. Units are normalised, and their
digests are grouped over the whole corpus: the earliest occurrence stays and later ones go.
Every later copy of a whole line goes. Sentences and pieces within lines repeat by chance, so
they only count as part of an unbroken run with enough words. What goes is reported by its
place in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demand_analytics.llm.texts import by_blocks, numbered, stored

#: Fewest words of a run of repeated units that is removed, apart from whole lines.
RUN_WORDS = 30

#: Words in a unit before its own words cut it, and one in how many words does.
LONG_UNIT, CUT_EVERY = 40, 8

#: The end of a sentence, of a line or of the text.
UNIT_END = re.compile(r"[.!?]+(?=\s)|\n|\Z")

_FIELDS = [("unit", "int"), ("start", "int"), ("end", "int"), ("words", "int"), ("digest", "long"), ("lines", "int")]


def _cuts(text: str) -> Iterator[int]:
    """Where the units of a text end."""
    start = 0
    for match in UNIT_END.finditer(text):
        end = match.end()
        if end - start > LONG_UNIT and len(words := list(re.finditer(r"\S+", text[start:end]))) > LONG_UNIT:
            yield from (start + w.end() for w in words[:-1] if crc32(w[0].lower().encode("utf-8")) % CUT_EVERY == 0)
        yield end
        start = end


def units(text: str | None) -> list[dict]:
    """Lines, and the sentences within them, that hold words.

    The digest covers the words in lower case, joined by single spaces.
    """
    import xxhash

    text, found, start = text or "", [], 0
    for end in _cuts(text):
        words = text[start:end].lower().split()
        if words:
            value = xxhash.xxh3_64_intdigest(" ".join(words).encode("utf-8"))
            found.append({"unit": len(found), "start": start, "end": end, "words": len(words),
                          "digest": value - (value >> 63 << 64)})
        start = end
    return found


def with_lines(text: str | None) -> list[dict]:
    """The units of a text, and each of its lines as one more, marked by its number of units."""
    import xxhash

    found, line = [], []
    for unit in units(text):
        if line and text.find("\n", line[-1]["start"], unit["start"]) >= 0:
            found.append(line)
            line = []
        line.append(unit)
    found += [line] if line else []
    whole = []
    for line in found:
        value = xxhash.xxh3_64_intdigest(" ".join(text[line[0]["start"]:line[-1]["end"]].lower().split()).encode("utf-8"), 1)
        whole.append({"unit": line[0]["unit"], "start": line[0]["start"], "end": line[-1]["end"], "lines": len(line),
                      "words": sum(u["words"] for u in line), "digest": value - (value >> 63 << 64)})
    return [u | {"lines": 0} for line in found for u in line] + whole


def passages(repeats: list[dict], run_words: int) -> list[dict]:
    """What goes of one text: long runs of its repeated units, and its repeated lines.

    ``repeats`` lists the places in it of what each passage holds.
    """
    whole = {u for r in repeats if r["lines"] for u in range(r["unit"], r["unit"] + r["lines"])}
    own = sorted((i for i, r in enumerate(repeats) if not r["lines"]), key=lambda i: repeats[i]["unit"])

    def runs(places: list[int]) -> list[list[int]]:
        found = []
        for i in places:
            if found and repeats[found[-1][-1]]["unit"] + 1 == repeats[i]["unit"]:
                found[-1].append(i)
            else:
                found.append([i])
        return found

    long = {i for run in runs(own) if sum(repeats[i]["words"] for i in run) >= run_words for i in run}
    return [{"start": repeats[run[0]]["start"], "end": repeats[run[-1]]["end"], "words": sum(repeats[i]["words"] for i in run),
             "repeats": run} for run in runs([i for i in own if i in long or repeats[i]["unit"] in whole])]


@F.arrow_udf(T.ArrayType(T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("words", T.LongType()),
    T.StructField("repeats", T.ArrayType(T.IntegerType()))])))
def passage_spans(repeats: pa.Array, run_words: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("words", pa.int64()), ("repeats", pa.list_(pa.int32()))]))
    return pa.array((passages(r.as_py(), n.as_py()) for r, n in zip(repeats, run_words)), kind)


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField(n, T.LongType() if t == "long" else T.IntegerType())
                                       for n, t in _FIELDS])))
def text_units(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([(n, pa.int64() if t == "long" else pa.int32()) for n, t in _FIELDS]))
    return by_blocks(lambda block: [with_lines(t) for t in block], texts, kind)


def repeated_passages(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """The repeated lines and runs of repeated units in a stored table with ``doc_id`` and ``text``.

    Occurrences rank by doc_id, rows without one last, then by row and place. Returns one
    row for each removed run: ``_row`` (see ``numbered``), ``doc_id``, ``start`` and ``end``
    in the original text, ``words``, and ``kept_doc_ids``, the documents whose copies stay.
    """
    cut = stored(numbered(docs, "doc_id", "text").select("_row", "doc_id", text_units("text").alias("units")).select(
        "_row", "doc_id", F.inline("units")), "units")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row", "unit")
    first = stored(cut.groupBy("digest").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1").select(
        "digest", F.col("first.doc_id").alias("kept"), F.col("first._row").alias("first_row"),
        F.col("first.unit").alias("first_unit")), "repeated-units")
    later = cut.join(first, "digest").where("_row != first_row or unit != first_unit")
    own = later.groupBy("_row", "doc_id").agg(F.collect_list(F.struct("unit", "start", "end", "words", "lines", "kept")).alias("own"))
    places = F.transform("own", lambda r: F.struct(r.unit, r.start, r.end, r.words, r.lines))
    return own.select("_row", "doc_id", "own", F.explode(passage_spans(places, F.lit(run_words))).alias("passage")).select(
        "_row", "doc_id", "passage.start", "passage.end", "passage.words", F.array_sort(F.array_distinct(F.filter(
            F.transform("passage.repeats", lambda i: F.col("own")[i]["kept"]), lambda k: k.isNotNull()))).alias("kept_doc_ids"))


@F.arrow_udf(T.StringType())
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def rest(text: str, own: list[dict]) -> str:
        at, kept = 0, []
        for span in own:
            kept.append(text[at:span["start"]])
            at = span["end"]
        return "".join([*kept, text[at:]])

    return pa.array((rest(t.as_py(), s.as_py()) if s.is_valid else None for t, s in zip(texts, spans)), pa.string())


def without_repeated_passages(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """All rows of a stored table, their texts without the repeated passages."""
    numbers = numbered(docs)
    spans = stored(repeated_passages(numbers, run_words), "passages").groupBy("_row").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_spans"))
    old = F.col("_doc.text")
    text = F.coalesce(_without(F.when(F.col("_spans").isNotNull(), old), F.col("_spans")), old)
    rows = numbers.join(spans, "_row", "left").select("_doc", text.alias("_text"))
    return rows.select(*[(F.col("_text") if c == "text" else F.col("_doc").getField(c)).alias(c) for c in docs.columns])
