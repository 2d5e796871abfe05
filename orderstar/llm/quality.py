"""Text quality from compression: does a text compress better beside good or bad examples?

Two zstandard dictionaries are trained, one on good and one on bad labelled
text. Each text is compressed with either, and the normalised difference of the
two sizes, together with how far the text compresses at all, becomes a
probability through logistic regression on the labelled sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm import tables

#: Most labelled documents that a model is fitted on.
MAX_TRAINING_ROWS = 6000
#: Bytes of each dictionary, and of the excerpt each labelled text gives to its training.
DICTIONARY_BYTES, EXCERPT_BYTES = 112_640, 4000
#: Pieces of a longer text that make up its excerpt, evenly spread from its start to its end.
EXCERPT_PIECES = 4
#: A text is kept from this score on.
KEEP_FROM = 0.7
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    good: bytes  #: zstandard dictionary of good text; empty: none
    bad: bytes
    weights: tuple[float, ...]

    def sizes(self, texts: pa.Array) -> np.ndarray:
        """Per text: its bytes, and its compressed bytes with the good and the bad dictionary."""
        good, bad = (
            zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(d) if d else None)
            for d in (self.good, self.bad)
        )
        raw = texts.fill_null("").cast(pa.large_binary())
        return np.array(
            [(len(b), len(good.compress(b)), len(bad.compress(b))) for b in raw.to_pylist()], dtype=float
        ).reshape(-1, 3)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features(self.sizes(texts)) @ np.array(self.weights), -30, 30)))


def features(sizes: np.ndarray) -> np.ndarray:
    """Inputs of the calibration: the normalised size difference, and the compression ratio in bands."""
    n, good, bad = sizes.T
    difference = (bad - good) / (bad + good)
    per_byte = (bad - good) / (n + 20)
    ratio = np.minimum(good, bad) / (n + 20)
    trust = np.minimum(1, n / 300)  # the sizes of short texts say little
    bands = [np.maximum(0, edge - ratio) * trust for edge in (0.1, 0.2, 0.3, 0.4)]
    return np.column_stack([np.ones(len(n)), difference, difference * trust, per_byte, per_byte * trust, trust, *bands])


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 60) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton's method."""
    scale = np.abs(x).max(axis=0) + 1e-9
    x, w = x / scale, np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w / scale


def dictionary(excerpts: list[bytes]) -> bytes:
    """A zstandard dictionary of the excerpts; none if they are too few to train one."""
    usable = [x for x in excerpts if len(x) >= 8]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, usable).as_bytes() if len(usable) >= 8 else b""
    except zstandard.ZstdError:
        return b""


def excerpt(text: Column) -> Column:
    """A text of up to EXCERPT_BYTES characters, or as many from pieces spread over the whole of it."""
    text, size = F.coalesce(text, F.lit("")), EXCERPT_BYTES // EXCERPT_PIECES
    start = lambda i: F.floor((F.length(text) - size) * i / (EXCERPT_PIECES - 1)).cast("int") + 1
    pieces = F.concat(*(F.substring(text, start(i), F.lit(size)) for i in range(EXCERPT_PIECES)))
    return F.when(F.length(text) <= EXCERPT_BYTES, text).otherwise(pieces)


def fit(sample: DataFrame) -> QualityModel:
    """Fit on (doc_id, text, label), a bounded sample; label 1 is good text.

    The dictionaries come from an excerpt of each text, the calibration from the
    sizes of whole texts. With no labels, or labels of one class, every score is
    that class's share, smoothed.
    """
    rows = sample.select("doc_id", "label", excerpt(F.col("text")).alias("excerpt")).collect()
    rows.sort(key=lambda r: (r.doc_id, r.label, r.excerpt))
    by_label = {y: [r.excerpt.encode()[:EXCERPT_BYTES] for r in rows if r.label == y] for y in (0, 1)}
    if not by_label[0] or not by_label[1]:
        share = (len(by_label[1]) + 1) / (len(rows) + 2)
        return QualityModel(b"", b"", (float(np.log(share / (1 - share))), *[0.0] * 9))
    model = QualityModel(dictionary(by_label[1]), dictionary(by_label[0]), ())

    @F.arrow_udf("array<double>")
    def sizes(texts: pa.Array) -> pa.Array:
        return pa.array(list(model.sizes(texts)), pa.list_(pa.float64()))

    measured = sample.select("doc_id", "label", sizes("text").alias("sizes")).collect()
    measured.sort(key=lambda r: (r.doc_id, r.label, r.sizes))
    x = features(np.array([r.sizes for r in measured]))
    weights = logistic(x, np.array([r.label for r in measured], dtype=float))
    return QualityModel(model.good, model.bad, tuple(map(float, weights)))


def quality_score(text: Column, model: QualityModel) -> Column:
    """0 to 1, higher for text like the good examples. Null and empty texts get the score of an empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return score(text)


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit on labels.quality, leaving one of four folds of documents unseen for measuring."""
    return fit(tables.labelled_sample(docs, labels, "quality", tables.in_fold(F.col("doc_id"), 4, 2), max_rows))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, and whether it is good enough to keep."""
    docs = tables.read(spark, folder, "documents")
    model = fit_on_labels(docs, tables.read(spark, folder, "labels"))
    scored = docs.select("doc_id", tables.in_fold(F.col("doc_id"), 4, 2).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose text scores as good, with their columns as they are."""
    model = fit_on_labels(docs, labels)
    return docs.where(quality_score(docs["text"], model) >= KEEP_FROM)
