"""Importance resampling: draw the documents whose words look most like a target corpus.

Texts become bags of hashed n-grams. A bucket's gain says how much more frequent it
is in the target than here; a document's weight is the sum of its gains. Gumbel noise
is added, so that taking the highest scores draws documents at random in proportion
to their weights, without repeats.

N-grams are found on the UTF-8 bytes: separators collapse to single spaces, and one
overlapped scan between look-arounds yields the span of every run of words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.llm import tables

BUCKETS, MAX_N = 10_000, 1
MIN_WORDS, DRAWN_PERCENT, SEED = 20, 10, 2024
#: Bits that a row's place within its partition takes in Spark's increasing ids.
PLACE_BITS = 33

#: Lower-cases A-Z and turns every ASCII byte but letters and digits into a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def gram_pattern(n: int) -> regex.Pattern:
    """n words between single spaces, whole words only."""
    return regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (n - 1))


def text_buckets(text: bytes | None, patterns: list[regex.Pattern], buckets: int) -> tuple[int, np.ndarray]:
    """The words of a text, and the bucket of each of its n-grams, repeats included."""
    line = b" ".join((text or b"").translate(FOLD).split())
    spans = (m.span() for p in patterns for m in p.finditer(line, overlapped=True))
    hashes = np.fromiter((crc32(line[a:b]) for a, b in spans), np.int64)
    return line.count(b" ") + 1 if line else 0, (hashes % buckets).astype(np.int32)


def hashed_grams(text: Column, max_n: int = MAX_N, buckets: int = BUCKETS) -> Column:
    """A struct of ``n_words`` and ``buckets``, one for each n-gram of up to max_n words."""

    @F.arrow_udf("n_words bigint, buckets array<int>")
    def grams(texts: pa.Array) -> pa.Array:
        patterns = [gram_pattern(n) for n in range(1, max_n + 1)]
        found = [text_buckets(t, patterns, buckets) for t in texts.cast(pa.large_binary()).to_pylist()]
        return pa.StructArray.from_arrays([pa.array([n for n, _ in found], pa.int64()), pa.array([b for _, b in found], pa.list_(pa.int32()))], ["n_words", "buckets"])

    return grams(text)


def bucket_counts(grams: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all rows fall into each bucket. Tasks send a row for each bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch["buckets"].flatten().to_numpy(), minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    rows = grams.select("buckets").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, dtype=np.int64)
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def bucket_gains(here: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of smoothed shares, target over here, rounded down."""
    all_here, all_target = float(here.sum() + len(here)), float(target.sum() + len(target))
    ratios = ((t + 1) * all_here / ((s + 1) * all_target) for s, t in zip(here.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def gumbel_noise(key: Column, seed: int = SEED) -> Column:
    """A thousand times standard Gumbel noise, rounded down, fixed by the key and the seed."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def ranked(rows: DataFrame, order: list[Column], scratch: tables.Scratch) -> DataFrame:
    """The rows with a column ``rank``, 1, 2, 3... in the order given, without one task seeing them all.

    Rows are sorted over all partitions and numbered within each; a partition's
    first rank comes from the row counts of those before it.
    """
    placed = scratch.save(rows.sort(*order).withColumn("place", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("place", PLACE_BITS)
    counts = placed.groupBy(part.alias("part")).count()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.col("place").bitwiseAND((1 << PLACE_BITS) - 1)
    joined = placed.join(F.broadcast(offsets), part == F.col("part"))  # a row for each partition
    return joined.withColumn("rank", F.col("before") + within + 1).drop("place", "part", "before")


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS,
             max_n: int = MAX_N, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for each document.

    The drawn documents are the given percentage, rounded down, of those with at
    least min_words words; ``rank`` numbers them by falling score and is null for all
    others. Both tables have a column text; a null text has no words. Ties go to the
    smaller doc_id, a null one last; rows that share a doc_id share its noise.
    """
    scratch = tables.Scratch(docs.sparkSession, "resample")
    read = lambda df, *columns: df.select(*columns, hashed_grams(F.col("text"), max_n, buckets).alias("grams")).select(*columns, "grams.*")
    grams = scratch.save(read(docs, "doc_id"), "grams")  # texts are scanned once
    gains = bucket_gains(bucket_counts(grams, buckets), bucket_counts(read(target), buckets))

    @F.arrow_udf("bigint")
    def weigh(found: pa.Array) -> pa.Array:
        total = np.concatenate([[0], np.cumsum(gains[found.flatten().to_numpy()])])
        ends = np.cumsum(found.value_lengths().to_numpy())
        return pa.array(total[ends] - total[ends - found.value_lengths().to_numpy()])

    weighed = grams.select("doc_id", "n_words", F.size("buckets").cast("long").alias("n_features"), weigh("buckets").alias("weight"))
    scored = scratch.save(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "scored")
    scratch.drop("grams")
    can_be_drawn = F.col("n_words") >= min_words
    n_drawn = scored.where(can_be_drawn).count() * percent // 100
    in_order = ranked(scored.where(can_be_drawn), [F.desc("score"), F.asc_nulls_last("doc_id"), F.col("n_features")], scratch)
    drawn = in_order.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    others = scored.where(~can_be_drawn).withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight towards the benchmark's words, and its rank among those drawn."""
    return resample(tables.read(spark, folder, "documents"), tables.read(spark, folder, "benchmark"))
