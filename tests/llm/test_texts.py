"""Row numbers stay with their rows however later reads split the files; large rows are stored in small groups."""

from __future__ import annotations

import weakref

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from demand_analytics.llm import decontaminate, line_dedup
from demand_analytics.llm.texts import BLOCK_CHARS, by_blocks, stored

SPLITS = "spark.sql.files.minPartitionNum"


@pytest.fixture
def docs(spark, tmp_path):
    path = str(tmp_path / "docs")
    texts = [f"text {i} of its own\nwith a line {i}\nand a line more {i}" for i in range(14)] + ["one two three four\nfive six"] * 2
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8).write.parquet(path)
    spark.conf.set(SPLITS, "1")
    yield spark.read.parquet(path)
    spark.conf.unset(SPLITS)


def test_contaminated_rows_are_dropped_after_another_split(spark, docs):
    benchmark = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    kept = decontaminate.without_contaminated(docs, benchmark)
    spark.conf.set(SPLITS, "8")
    assert {r.doc_id for r in kept.collect()} == set(range(14))


def test_lines_are_cut_from_their_own_text_after_another_split(spark, docs):
    out = line_dedup.without_repeated_chunks(docs)
    spark.conf.set(SPLITS, "8")
    before = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id: r.text for r in out.collect()} == before | {15: ""}


def test_large_rows_are_written_a_few_at_a_time(spark):
    rows = spark.range(0, 12, 1, 1).select("id", F.expr("transform(sequence(1, 500000), x -> xxhash64(x, id))").alias("values"))
    table = stored(rows, "large-rows", large_rows=True)
    groups = [pq.ParquetFile(path.removeprefix("file://")).metadata for path in table.inputFiles()]
    assert max(m.row_group(i).num_rows for m in groups for i in range(m.num_row_groups)) <= 6
    assert table.where("size(values) = 500000").count() == 12


def test_values_of_a_block_are_gone_before_the_next():
    class Text(str):
        pass

    held = []

    def function(block):
        assert not any(ref() is not None for ref in held)
        out = [Text(len(t)) for t in block]
        held.extend(map(weakref.ref, out))
        return out

    texts = pa.array(["x" * (BLOCK_CHARS // 2)] * 5)
    assert by_blocks(function, texts, pa.string()).to_pylist() == [str(BLOCK_CHARS // 2)] * 5
    assert by_blocks(function, texts[:0], pa.string()).to_pylist() == []
