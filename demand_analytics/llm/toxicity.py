"""Toxicity scores by weak supervision.

Many weak voters mark a text when it holds a term of theirs. Lexicon voters hold whole
words and pattern voters hold word beginnings, which also catch inflected forms; both are
mined from a bounded sample of labelled documents and dealt out so that each voter sees
other terms. A generative label model then explains how the voters agree over the whole
corpus: it estimates from the vote counts alone how often each voter marks toxic and clean
texts, and which voters depend on each other (a tree of correlations). Its posterior
probabilities, not the labels, train the linear classifier that scores texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demand_analytics.llm.labelled import SAMPLE_ROWS, letters, sample
from demand_analytics.llm.texts import blocks, by_blocks, stored

#: Voters of each kind. All vote patterns together are at most 2 ** (2 * VOTERS).
VOTERS = 6

#: Letters of a word beginning, terms that voters hold in all, and further terms that the classifier weighs.
PREFIX, TERMS, FREQUENT_TERMS = 5, 2000, 20_000

#: How many times likelier a voter's term is in a toxic text than in a clean one, at least.
TIMES_LIKELIER = 80


def terms(text: str | None) -> set[str]:
    """The distinct words of a text, and the beginnings of the longer ones marked by ``*``."""
    words = set(letters((text or "").lower()))
    return words | {w[:PREFIX] + "*" for w in words if len(w) > PREFIX}


def term_counts(training: DataFrame) -> DataFrame:
    """In how many toxic and clean texts of the sample each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label")):
                (toxic if label.as_py() else clean).update(terms(text.as_py()))
        seen = list(toxic | clean)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.string()), pa.array([toxic[t] for t in seen], pa.int64()),
                                          pa.array([clean[t] for t in seen], pa.int64())], ["term", "toxic", "clean"])

    return training.mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def mine_terms(counted: DataFrame, toxic_texts: int, clean_texts: int, limit: int = TERMS) -> list[str]:
    """Terms that occur more often in toxic texts than chance explains, the surest first.

    A term needs three toxic texts and log odds of three standard errors above none. So that
    chance company of toxic words is not mined too, it must also be ``TIMES_LIKELIER`` times likelier in a
    toxic text, however rare these are, or occur in ten toxic texts for each clean one.
    """
    a, b, toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5, toxic_texts + 1, clean_texts + 1
    odds = F.log(a / (toxic - a)) - F.log(b / (clean - b))
    error = F.sqrt(1 / a + 1 / (toxic - a) + 1 / b + 1 / (clean - b))
    found = counted.where((F.col("toxic") >= 3) & (
        (F.col("toxic") >= 10 * F.col("clean"))
        | (F.col("toxic") * clean_texts >= TIMES_LIKELIER * F.col("clean") * toxic_texts))).withColumn("surely", odds - 3 * error).where(
        "surely > 0").orderBy(F.desc("surely"), "term").limit(limit)
    return [r.term for r in found.collect()]


def voters(mined: list[str]) -> dict[str, int]:
    """The voter of each term: words are dealt to the first ``VOTERS``, beginnings to the others."""
    words, starts = [t for t in mined if t[-1] != "*"], [t for t in mined if t[-1] == "*"]
    return {t: i % VOTERS for i, t in enumerate(words)} | {t: VOTERS + i % VOTERS for i, t in enumerate(starts)}


def votes(text: str | None, voter: dict[str, int]) -> int:
    """Who marks the text, one bit for each voter."""
    marks = 0
    for term in voter.keys() & terms(text):
        marks |= 1 << voter[term]
    return marks


def vote_counts(docs: DataFrame, voter: dict[str, int]) -> dict[int, int]:
    """How many of all documents get each pattern of votes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for block in blocks(batch.column("text")):
                seen.update(votes(t, voter) for t in block)
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.int64()), pa.array(list(seen.values()), pa.int64())],
                                         ["marks", "n"])

    rows = docs.select("text").mapInArrow(count, "marks long, n long").groupBy("marks").agg(F.sum("n").alias("n"))
    return {r.marks: r.n for r in rows.collect()}


class LabelModel:
    """Two hidden classes of texts that explain how voters agree.

    In toxic texts each voter may depend on one other; the links form a tree of the
    strongest correlations. Marks on clean texts are coincidences and count as independent,
    so that agreement speaks for toxicity. Fitted by expectation maximisation on the counts
    of vote patterns.
    """

    def __init__(self, counts: dict[int, int], rounds: int = 60, least_information: float = 1e-3):
        marks, n = np.array(list(counts)), np.array(list(counts.values()), float)
        bits = self._bits(marks)
        posterior = np.where(bits.sum(axis=1) > 0, 0.9, 0.01)
        for _ in range(rounds):
            self._fit(bits, n, posterior, least_information)
            posterior = self._posterior(bits)

    @staticmethod
    def _bits(marks: np.ndarray) -> np.ndarray:
        return (marks[:, None] >> np.arange(2 * VOTERS) & 1).astype(int)

    def _fit(self, bits: np.ndarray, n: np.ndarray, posterior: np.ndarray, least: float) -> None:
        weights = np.stack([n * (1 - posterior), n * posterior])
        #: The share of clean and of toxic texts, and the share of each that every voter marks.
        self.prior = (weights.sum(axis=1) + 1) / (n.sum() + 2)
        self.accuracy = (weights @ bits + 0.5) / (weights.sum(axis=1, keepdims=True) + 1)
        single = np.stack([1 - self.accuracy, self.accuracy], axis=2)
        # pair[i, a, j, b]: the chance that voters i and j say a and b about a toxic text
        shown = np.stack([1 - bits, bits], axis=2)
        pair = (np.einsum("n,nia,njb->iajb", weights[1], shown, shown) + 0.25) / (weights[1].sum() + 1)
        information = (pair * np.log(pair / (single[1][:, :, None, None] * single[1]))).sum(axis=(1, 3))
        #: For each voter the one it depends on, or -1.
        self.parent = np.full(len(information), -1)
        self.log_chance = np.log(single)[:, :, None, :].repeat(2, axis=2)  # [class, voter, parent's vote, vote]
        inside, outside = [0], set(range(1, len(information)))
        while outside:
            i, j = max(((i, j) for i in inside for j in outside), key=lambda p: information[p])
            if information[i, j] > least:
                self.parent[j] = i
                self.log_chance[1, j] = np.log(pair[i, :, j] / pair[i, :, j].sum(axis=1, keepdims=True))
            inside.append(j)
            outside.remove(j)

    def _posterior(self, bits: np.ndarray) -> np.ndarray:
        above = np.where(self.parent < 0, 0, bits[:, self.parent])
        each = self.log_chance[:, np.arange(bits.shape[1]), above, bits].sum(axis=2) + np.log(self.prior)[:, None]
        return 1 / (1 + np.exp(np.clip(each[0] - each[1], -500, 500)))

    def probability(self, marks: int) -> float:
        """The chance that a text with these votes is toxic."""
        return float(self._posterior(self._bits(np.array([marks])))[0])


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict[str, float]:
    """Weights of the linear classifier by term; the empty term holds the constant.

    ``labels`` (``doc_id``, ``label``) only serve to mine the voters' terms, from about
    ``sample_rows`` documents at most; the classifier is trained on the same texts with
    the label model's posteriors. It weighs the voters' terms and the most frequent others.
    The label model reads every document. Without any toxic label no voter has terms, and
    every text scores near 0.
    """
    texts = sample(docs, labels, sample_rows).groupBy("text").agg(F.max("label").alias("label"))  # copies count once
    training = stored(texts, "toxicity-sample")
    counted = stored(term_counts(training), "toxicity-terms")
    toxic = training.where("label = 1").count()
    mined = mine_terms(counted, toxic, training.count() - toxic)
    if not mined:
        return {"": math.log(1e-3)}
    voter = voters(mined)
    model = LabelModel(vote_counts(docs, voter))
    frequent = counted.orderBy(F.desc(F.col("toxic") + F.col("clean")), "term").limit(FREQUENT_TERMS).collect()
    weighed = list(dict.fromkeys(mined + [r.term for r in frequent]))
    number = {term: i for i, term in enumerate(weighed)}

    def vector(text: str):
        return Vectors.sparse(len(number), [(i, 1.0) for i in sorted(number[t] for t in number.keys() & terms(text))])

    chance = F.udf(lambda text: model.probability(votes(text, voter)), "double")
    rows = stored(training.select(F.udf(vector, VectorUDT())("text").alias("features"), chance("text").alias("p")),
                  "toxicity-features")
    both = rows.select("features", F.explode(F.array(
        F.struct(F.lit(1).alias("label"), F.col("p").alias("weight")),
        F.struct(F.lit(0).alias("label"), (1 - F.col("p")).alias("weight")))).alias("target")).select("features", "target.*")
    trained = LogisticRegression(weightCol="weight", maxIter=60, regParam=1e-4, elasticNetParam=1.0).fit(
        both.where("weight > 0.001"))
    weights = trained.coefficients.toArray()
    return {weighed[i]: float(weights[i]) for i in np.flatnonzero(weights)} | {"": float(trained.intercept)}


def scorer(weights: dict[str, float]):
    """A column function from text to its toxicity between 0 and 1; null counts as empty."""

    def score(text: str | None) -> float:
        total = weights[""] + sum(weights[t] for t in weights.keys() & terms(text))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))

    @F.arrow_udf("double")
    def compute(texts: pa.Array) -> pa.Array:
        return by_blocks(lambda block: [score(t) for t in block], texts, pa.float64())

    return compute


def without_toxic(docs: DataFrame, weights: dict[str, float], threshold: float = 0.5) -> DataFrame:
    """The rows whose text scores below ``threshold``, with all their columns."""
    return docs.where(scorer(weights)("text") < threshold)
