"""Training sequences of one document each, by power-of-two decomposition.

The tokens of a document are cut into pieces whose lengths are powers of two: as many of the
largest as fit, then one for each binary digit of the rest. Every piece is a full sequence of
its length, so no sequence crosses documents and none needs padding. Sequences of equal
length form a bucket; they are numbered bucket by bucket, so a loader takes batches of one
length from one range of numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from demand_analytics.llm.texts import BLOCK_CHARS

#: Tokens of the longest sequences.
LARGEST = 4096

#: Bits of a sequence number for the task that made it and for its place there; its bucket stands above.
TASK_BITS, PLACE_BITS = 24, 34

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long"


def pieces(n_tokens: int, largest: int = LARGEST) -> list[int]:
    """The lengths of a document's pieces, longest first; ``largest`` is a power of two."""
    rest = n_tokens % largest
    return [largest] * (n_tokens // largest) + [1 << i for i in range(rest.bit_length() - 1, -1, -1) if rest >> i & 1]


def _cut(batches: Iterator[pa.RecordBatch], make_encoder: Callable, end_id: int, largest: int) -> Iterator[pa.RecordBatch]:
    """The pieces of each text, numbered by bucket, task and place among those of equal length in the task."""
    encode, made, task = make_encoder(), Counter(), TaskContext.get().partitionId()
    for batch in batches:
        for block in _blocks(batch):
            rows = []
            for row, ids in enumerate(encode(block.column("text"))):
                ids, start = np.append(ids, np.uint32(end_id)), 0
                for length in pieces(len(ids), largest):
                    number = ((length.bit_length() - 1) << TASK_BITS | task) << PLACE_BITS | made[length]
                    rows.append((row, start, length, ids[start:start + length].tobytes(), len(ids), number))
                    made[length] += 1
                    start += length
            row, *columns = zip(*rows)
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(pa.array(row)), *map(pa.array, columns, kinds)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id"])


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of about ``BLOCK_CHARS`` bytes of text or of one row."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy())
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        upto = max(int(np.searchsorted(ends, before + BLOCK_CHARS, "right")), at + 1)
        yield batch.slice(at, upto - at)
        at = upto


def sequences(docs: DataFrame, make_encoder: Callable, end_id: int, largest: int = LARGEST) -> DataFrame:
    """Every document's tokens as sequences of power-of-two lengths.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``make_encoder`` runs in
    each task and returns a function from an Arrow array of texts to their ids. ``end_id``
    closes each document, so one whose text is null or empty still has that token. Rows of
    equal ``doc_id`` are cut separately. Returns ``doc_id``, ``start`` (the tokens of the
    document before the piece), ``length``, ``ids`` (packed little-endian unsigned 32-bit
    integers), ``doc_tokens`` and ``sequence_id``. The sequences of a bucket have the numbers
    of one range, shorter buckets first; numbers follow how Spark splits ``docs``, so store the
    result before reading it twice.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _cut(batches, make_encoder, end_id, largest), f"doc_id {kind}, {PIECES}")


def save_buckets(sequences: DataFrame, path: str) -> None:
    """Write the sequences as Parquet with one folder for each length."""
    sequences.sortWithinPartitions("length").write.partitionBy("length").parquet(path)
