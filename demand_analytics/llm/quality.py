"""Quality scores with a factorisation machine.

Features are hashed words, statistics of a text's structure and numbers from the document's
metadata. The machine weighs each feature and, through a few latent factors per feature, each pair of features.
Over a text's non-zero features, the sum over all pairs equals half of (square of the sum
minus sum of the squares) for each factor, so scoring takes time linear in the text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demand_analytics.llm.labelled import SAMPLE_ROWS, bucket, sample
from demand_analytics.llm.texts import by_blocks, stored

#: Features of hashed words, and latent factors of each feature.
BUCKETS, FACTORS = 4096, 4

#: Words whose feature numbers a scoring task remembers before starting anew.
CACHED_WORDS = 500_000

STRUCTURE = ["length", "capitals", "digits", "symbols", "line_breaks", "word_length", "distinct_words", "most_common_word",
             "repeated_lines", "other_letters"]


def structure(text: str, words: Counter) -> list[float]:
    """The statistics named in ``STRUCTURE``; all but the first two lengths are shares."""
    n_words = max(words.total(), 1)
    of = np.bincount(np.frombuffer(text.encode("utf-8"), "u1"), minlength=256)
    size = max(int(of.sum()), 1)
    capitals, small, digits = int(of[65:91].sum()), int(of[97:123].sum()), int(of[48:58].sum())
    breaks, spaces, others = int(of[10]), int(of[32] + of[9] + of[13]), int(of[128:].sum())
    lines = text.split("\n")
    return [math.log1p(len(text)) / 10, capitals / size, digits / size,
            (size - capitals - small - digits - breaks - spaces - others) / size, breaks / size * 10,
            min(size / n_words / 20, 5.0), len(words) / n_words, max(words.values(), default=0) / n_words,
            1 - len(set(lines)) / len(lines), others / size]


class _Numbers(dict):
    """The feature number of each word seen so far."""

    def __missing__(self, word: str) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = found = bucket(word, BUCKETS)
        return found


def metadata_values(columns: Sequence[str]) -> Column:
    """The logarithms of numeric metadata columns; a value that is missing or not above 0 is 0."""
    return F.array(*[F.coalesce(F.when(F.col(c) > 0, F.ln(F.col(c).cast("double") + 1)), F.lit(0.0)) for c in columns]).cast(
        "array<double>")


def features(text: str | None, metadata: Sequence[float], numbers: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers in order and their values; the words' values have length 1 together."""
    words = Counter((text or "").lower().split())
    hashed = np.bincount(np.fromiter(map(numbers.__getitem__, words), int, len(words)),
                         np.fromiter(words.values(), float, len(words)), BUCKETS)
    at = np.flatnonzero(hashed)
    value = hashed[at] / max(np.sqrt((hashed[at] ** 2).sum()), 1e-9)
    numeric = [*structure(text or "", words), *metadata]
    return np.append(at, BUCKETS + np.arange(len(numeric))), np.append(value, numeric)


@dataclass
class Machine:
    """A fitted factorisation machine and the scaling of its numeric features."""

    constant: float
    linear: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def score(self, at: np.ndarray, value: np.ndarray) -> float:
        """The probability of label 1."""
        value, n = value.copy(), len(self.mean)
        value[-n:] = np.clip((value[-n:] - self.mean) / self.spread, -5, 5)
        part = self.factors[at] * value[:, None]
        pairs = 0.5 * (part.sum(axis=0) ** 2 - (part ** 2).sum(axis=0)).sum()
        return float(1 / (1 + np.exp(-np.clip(self.constant + self.linear[at] @ value + pairs, -500, 500))))


def fit(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), sample_rows: int = SAMPLE_ROWS) -> Machine:
    """Fit on about ``sample_rows`` labelled documents at most (``doc_id``, ``label`` 0 or 1).

    ``metadata`` names numeric columns of ``docs`` that may tell quality. Without labels of
    both kinds every text gets the smoothed share of label 1.
    """
    n = len(STRUCTURE) + len(metadata)
    width = BUCKETS + n

    def vector(text: str, more: list[float]):
        at, value = features(text, more, _Numbers())
        return Vectors.sparse(width, at, value)

    rows = stored(sample(docs, labels, sample_rows, metadata_values(metadata).alias("metadata")).select(
        "label", F.udf(vector, VectorUDT())("text", "metadata").alias("raw")), "quality-features")
    seen = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(seen) < 2:
        share = (seen.get(1, 0) + 1) / (sum(seen.values()) + 2)
        nothing = np.zeros(n)
        return Machine(math.log(share / (1 - share)), np.zeros(width), np.zeros((width, FACTORS)), nothing, nothing + 1)
    dense = F.slice(vector_to_array("raw"), BUCKETS + 1, n)
    stats = rows.select(dense.alias("s")).select(*[
        f(F.col("s")[i]) for f in (F.mean, F.stddev_pop) for i in range(n)]).first()
    mean, spread = np.array(stats[:n]), np.maximum(np.array(stats[n:]), 1e-6)

    def scale(raw):
        value = raw.values.copy()
        value[-n:] = np.clip((value[-n:] - mean) / spread, -5, 5)
        return Vectors.sparse(width, raw.indices[value != 0], value[value != 0])  # the trainer takes no stored zeros

    scaled = stored(rows.select("label", F.udf(scale, VectorUDT())("raw").alias("features")), "quality-scaled")
    model = FMClassifier(factorSize=FACTORS, stepSize=0.05, maxIter=150, regParam=1e-5, initStd=0.01, seed=1,
                         solver="adamW").fit(scaled)
    return Machine(float(model.intercept), model.linear.toArray(), model.factors.toArray(), mean, spread)


def scorer(machine: Machine):
    """A column function from text and ``metadata_values`` to the probability of good quality; null text counts as empty."""

    @F.arrow_udf("double")
    def compute(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        numbers = _Numbers()
        for texts, metadata in batches:
            more = iter(metadata.to_pylist())
            yield by_blocks(lambda block: [machine.score(*features(t, next(more), numbers)) for t in block], texts, pa.float64())

    return compute
