"""Streaming aggregates that keep one current row per key and publish it as plain Parquet.

Structured Streaming holds the state: it knows which source files are done and what each key
has come to, so a restarted job goes on where it stopped. After each micro-batch the changed
keys are appended to an ordinary Parquet folder; the current table is each key's newest row.
A batch that is written twice after a failure has the same rows and changes nothing.
Large states belong in Spark's RocksDB state store (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def arriving_files(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files of a table, be it one file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream takes a plain path for a folder; as a pattern the same path may name a file too.
    folder, _, name = path.rpartition("/")
    return reader.parquet(f"{folder}/[{name[0]}]{name[1:]}")


class KeyedStream:
    """Keeps ``aggregate``, a grouping by ``keys``, up to date under ``root``."""

    def __init__(self, spark: SparkSession, root: str, aggregate: Callable[[DataFrame], DataFrame], keys: Sequence[str]):
        self.spark, self.aggregate, self.keys = spark, aggregate, list(keys)
        self.changes, self.checkpoint = f"{root}/changes", f"{root}/checkpoint"

    def run(self, source: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> None:
        """Process every file of the table at ``source`` that earlier runs have not processed, then stop."""
        def publish(changed: DataFrame, batch_id: int) -> None:
            changed.withColumn("batch", F.lit(batch_id)).write.mode("append").parquet(self.changes)

        stream = self.aggregate(arriving_files(self.spark, source, schema, max_files_per_trigger))
        stream.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", self.checkpoint).trigger(
            availableNow=True).start().awaitTermination()

    def current(self) -> DataFrame:
        """The newest row of each key."""
        changes = self.spark.read.parquet(self.changes)
        values = [c for c in changes.columns if c not in (*self.keys, "batch")]
        return changes.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch").alias("_newest")).select(
            *self.keys, *[F.col("_newest").getField(c).alias(c) for c in values])
