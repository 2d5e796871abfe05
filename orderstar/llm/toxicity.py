"""Toxicity from a factorization machine over hashed terms.

Beside a weight for each term, the model learns a small vector for each, and
adds the dot product of every pair of terms that meet in a text. So a word that
is harmless alone can count when it stands beside another, which a sum of term
weights misses. Terms are whole words and word stems, in lower case.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm import tables
from orderstar.llm.wordhash import LOWER, NON_LETTERS, blocks, mix

#: Most labelled documents that a model is fitted on.
MAX_TRAINING_ROWS = 12_000
#: Bits of a hashed term, bytes of a stem, and most terms that a model weighs.
TERM_BITS, STEM_BYTES, MAX_TERMS = 24, 6, 1000
RANK = 6
TOXIC_FROM = 0.5


def hashed_terms(texts: pa.Array):
    """Yield (first row, rows, row of each term, term) for blocks of the texts.

    Each distinct word of a row counts once. Stems come once for each distinct
    word, up to twice, as two terms: the stem, and the stem met in a second word.
    """
    for b in blocks(texts, NON_LETTERS):
        words = b.hashes(LOWER)
        stems = b.hashes(LOWER, STEM_BYTES)
        row = b.row.astype(np.uint64)
        _, first = np.unique(mix(words + row), return_index=True)
        row, words, stems = b.row[first], words[first], stems[first]
        order = np.lexsort((stems, row))
        row, words, stems = row[order], words[order], stems[order]
        same = np.zeros(len(row), dtype=bool)
        same[1:] = (stems[1:] == stems[:-1]) & (row[1:] == row[:-1])
        second = same.copy()
        second[1:] &= ~same[:-1]
        fresh = ~same
        shift = np.uint64(64 - TERM_BITS)
        terms = np.concatenate([words >> shift, mix(stems[fresh] + np.uint64(1)) >> shift, mix(stems[second] + np.uint64(2)) >> shift])
        yield b.first_row, b.rows, np.concatenate([row, row[fresh], row[second]]), terms.astype(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    terms: np.ndarray  #: sorted hashed terms that have weights
    bias: float
    weights: np.ndarray
    factors: np.ndarray  #: a vector of RANK numbers for each term

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = np.full(len(texts), self.bias)
        if len(self.terms):
            known = np.zeros(1 << TERM_BITS, dtype=bool)
            known[self.terms] = True
            for first, rows, row, terms in hashed_terms(texts):
                hit = known[terms]
                row, k = row[hit], np.searchsorted(self.terms, terms[hit])
                total = np.bincount(row, self.weights[k], rows)
                for v in self.factors.T:
                    total += 0.5 * (np.bincount(row, v[k], rows) ** 2 - np.bincount(row, v[k] ** 2, rows))
                out[first : first + rows] += total
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def choose_terms(row: np.ndarray, terms: np.ndarray, y: np.ndarray, max_terms: int = MAX_TERMS) -> np.ndarray:
    """The terms whose share of toxic rows departs most from the overall share."""
    distinct, index = np.unique(terms, return_inverse=True)
    n, toxic = np.bincount(index), np.bincount(index, y[row])
    share = y.mean()
    z = np.abs(toxic - n * share) / np.sqrt(n * share * (1 - share) + 1)
    best = np.lexsort((distinct, -z))[:max_terms]
    return np.sort(distinct[best[(n[best] >= 3) & (z[best] > 3)]])


def train(x: np.ndarray, y: np.ndarray, steps: int = 400, rate: float = 0.03, ridge: float = 2e-4) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and factors by full-batch Adam on the logistic loss."""
    rng = np.random.Generator(np.random.PCG64(7))
    share = np.clip(y.mean(), 0.01, 0.99)
    parts = [np.array([np.log(share / (1 - share))]), np.zeros(x.shape[1]), rng.normal(0, 0.05, (x.shape[1], RANK))]
    parts = [p.astype(np.float32) for p in parts]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for t in range(1, steps + 1):
        bias, w, v = parts
        xv = x @ v
        z = bias + x @ w + 0.5 * ((xv**2).sum(axis=1) - x @ (v**2).sum(axis=1))  # x is 0 or 1
        error = ((1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / len(y)).astype(np.float32)
        xe = x.T @ error
        grads = [error.sum(keepdims=True), xe + ridge * w, x.T @ (xv * error[:, None]) - v * xe[:, None] + ridge * v]
        for p, g, m, s in zip(parts, grads, first, second, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= rate * (m / (1 - 0.9**t)) / (np.sqrt(s / (1 - 0.999**t)) + 1e-8)
    return float(parts[0][0]), parts[1].astype(float), parts[2].astype(float)


def fit(sample: DataFrame, max_terms: int = MAX_TERMS) -> ToxicityModel:
    """Fit on (doc_id, text, label), a bounded sample; label 1 is toxic.

    The model weighs up to max_terms terms, those that tell the labels apart best.
    Tasks hash the texts; only term numbers reach the driver. With no labels, or
    labels of one class, every score is that class's share, smoothed.
    """

    @F.arrow_udf("array<int>")
    def terms_of(texts: pa.Array) -> pa.Array:
        out: list[np.ndarray] = []
        for _, rows, row, terms in hashed_terms(texts):
            order = np.argsort(row, kind="stable")
            out += np.split(terms[order].astype(np.int32), np.searchsorted(row[order], np.arange(1, rows)))
        return pa.array(out, pa.list_(pa.int32()))

    found = sample.select("doc_id", "label", terms_of("text").alias("terms")).toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    y = found["label"].to_numpy().astype(np.float32)
    nothing = np.zeros(0, dtype=np.int64)
    if len(set(y.tolist())) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        return ToxicityModel(nothing, float(np.log(share / (1 - share))), np.zeros(0), np.zeros((0, RANK)))
    lists = found["terms"].combine_chunks()
    row = np.repeat(np.arange(len(y)), lists.value_lengths().to_numpy())
    terms = lists.flatten().to_numpy().astype(np.int64)
    chosen = choose_terms(row, terms, y, max_terms)
    hit = np.isin(terms, chosen)
    x = np.zeros((len(y), len(chosen)), dtype=np.float32)
    x[row[hit], np.searchsorted(chosen, terms[hit])] = 1
    return ToxicityModel(chosen, *train(x, y))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """0 to 1, higher for text like the toxic examples. Null and empty texts score by the bias alone."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return score(text)


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit on labels.toxic, leaving one of five folds of documents unseen for measuring."""
    return fit(tables.labelled_sample(docs, labels, "toxic", tables.in_fold(F.col("doc_id"), 5, 0), max_rows))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, and whether it counts as toxic."""
    docs = tables.read(spark, folder, "documents")
    model = fit_on_labels(docs, tables.read(spark, folder, "labels"))
    scored = docs.select("doc_id", tables.in_fold(F.col("doc_id"), 5, 0).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
