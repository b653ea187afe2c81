"""Helpers that the corpus operators share: bounded blocks of texts, row keys, stored stages."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demand_analytics.session import scratch_path

#: Characters of text that a task turns into Python words at once.
BLOCK_CHARS = 2_000_000


def blocks(texts: pa.Array, size: int = BLOCK_CHARS) -> Iterator[list[str | None]]:
    """The texts in order, in lists of at most ``size`` characters or of one text."""
    block, chars = [], 0
    for text in texts:
        text = text.as_py()
        if block and chars + len(text or "") > size:
            yield block
            block, chars = [], 0
        block.append(text)
        chars += len(text or "")
    if block:
        yield block


def by_blocks(function: Callable[[list[str | None]], list], texts: pa.Array, kind: pa.DataType) -> pa.Array:
    """``function`` over all texts of an Arrow batch. Only one bounded block is held as Python values at a time."""
    return pa.concat_arrays([pa.array([], kind), *(pa.array(function(block), kind) for block in blocks(texts))])


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def numbered(docs: DataFrame, *columns: str) -> DataFrame:
    """``_row``, a number for each row, with the named ``columns`` of ``docs``.

    The table is written once with its numbers. How Spark splits files, and with it any
    number made while reading, follows the cores at hand; stored numbers name the same row
    in every later read, repeated rows and rows without an id included. Without
    ``columns``, the whole row comes as one struct ``_doc``: its column names then meet no
    others. Such a table can be passed again for further columns and keeps its numbers.
    """
    if docs.columns != ["_row", "_doc"]:
        docs = stored(docs.select(F.monotonically_increasing_id().alias("_row"), F.struct("*").alias("_doc")), "numbered")
    return docs.select("_row", *[F.col("_doc").getField(c).alias(c) for c in columns]) if columns else docs


def marked(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` of a ``numbered`` table with ``_marked``: whether ``keys`` holds their ``_row``.

    The keys travel to all tasks as one bit for each row of the table, so rows that need no
    join can stay where they are, and their texts out of the shuffle.
    """
    word = F.shiftright("_row", 6)
    bits = keys.groupBy(word.alias("_word")).agg(F.expr("bit_or(shiftleft(1L, int(_row & 63)))").alias("_bits"))
    return rows.withColumn("_word", word).join(F.broadcast(bits), "_word", "left").select(
        *rows.columns, F.expr("coalesce(getbit(_bits, int(_row & 63)) = 1, false)").alias("_marked"))


#: Parquet looks at its buffers every 100 rows at first. For rows of several megabytes it has to
#: look at each one, so that neither the writer nor a reader holds more than a few of them.
LARGE_ROWS = {"parquet.block.size": 16 << 20, "parquet.block.size.row.check.min": 1, "parquet.block.size.row.check.max": 1,
              "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}


def stored(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    What follows starts from files that every executor sees, so a lost executor repeats
    only its own part, and each reader of the table shares one computation. With
    ``large_rows``, memory stays bounded when single rows take megabytes.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").options(**(LARGE_ROWS if large_rows else {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
