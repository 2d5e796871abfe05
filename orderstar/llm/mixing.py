"""Mixing text sources to target weights.

Weighted fair queueing: within its source, every document stands in a fixed
shuffled order and finishes at a virtual time, the words that its source has
given so far over the source's target. Sorted by that time, all sources advance
in step, and the mix is the order's start, up to the total budget. A source
whose target exceeds its size is gone through again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.llm import tables

#: Weights of the sources, in the order of their names and then over again.
WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of input, and most times that a document is taken.
BUDGET, MAX_PASSES = 1.5, 2
#: Rows that a task adds up in order, about.
ROWS_PER_RANGE = 200_000


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source its words and target, from (source, source_size), a row for each source.

    The budget is shared by weight. A source gets no more than its size times
    MAX_PASSES; what is over is shared among the others. Sources are filled in the
    order in which a growing share would reach their limit: those reached first
    get the limit, all others the same share for each unit of weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int")).cast("double")
    limit = (MAX_PASSES * F.col("source_size")).cast("double")
    all_rows = Window.partitionBy()
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    left = F.sum("source_size").over(all_rows) * BUDGET - before("limit")
    shared = sizes.withColumns({"weight": weight, "limit": limit}).withColumns(
        {"share": left / (F.sum("weight").over(all_rows) - before("weight")), "turn": F.row_number().over(filling)}
    )
    first_below = F.min(F.when(F.col("share") * F.col("weight") < F.col("limit"), F.struct("turn", "share"))).over(all_rows)
    target = F.least("limit", F.coalesce(first_below["share"] * F.col("weight"), "limit"))
    return shared.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """(doc_id, size, source_size, target, taken, virtual_time) for each document.

    docs has doc_id, source and text; size defaults to the text's words. taken is
    how many words the mix takes from the document, over all passes; the document
    in which a source's share ends is cut there. virtual_time is when the document
    first finishes, null if its source has no words. A null source is a source of
    its own. Documents of the same doc_id follow each other by size.
    """
    scratch = tables.Scratch(docs.sparkSession, "mix_sources")
    size = word_count(docs["text"]) if size is None else size
    rows = scratch.save(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id").alias("shuffled")), "sizes")

    # A running total in two steps, so that no task has a whole source: first the
    # totals of ranges of the shuffled order, then the documents within each range.
    bits = min(max(8, (rows.count() // ROWS_PER_RANGE).bit_length() + 2), 20)
    rows = rows.withColumn("range", F.shiftright("shuffled", 64 - bits))
    ranges = scratch.save(rows.groupBy("source", "range").agg(F.sum("size").alias("range_size")), "ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")))
    targets = targets.withColumnRenamed("source", "of_source")
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    ranges = ranges.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("source", "range_size")
    ranges = ranges.withColumnRenamed("range", "of_range")
    placed = rows.join(ranges, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("range") == F.col("of_range")))
    within = Window.partitionBy("of_source", "range").orderBy("shuffled", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("done", F.col("before") + F.sum("size").over(within))

    # The targets make up the whole budget, so the budget ends when every source has
    # given its target, at virtual time 1: what finishes later is cut off.
    start = lambda k: F.col("done") - F.col("size") + k * F.col("source_size")
    parts = (F.greatest(F.lit(0), F.least("size", F.round("target").cast("long") - start(k))) for k in range(MAX_PASSES))
    taken = reduce(Column.__add__, parts).cast("long")
    time = F.col("done") / F.nullif("target", F.lit(0.0))
    return placed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), time.alias("virtual_time"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of all sources takes, in the order of the mix."""
    return mix_sources(tables.read(spark, folder, "documents")).sort("virtual_time", "doc_id")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, in its order, with a column ``mix`` that holds
    (virtual_time, size, taken). If docs has such a column, the new one gets an underscore
    in front. Rows that share a doc_id share the first of their places in the mix."""
    name, key = tables.free_name(docs, "mix"), tables.free_name(docs, "mixed_id")
    mix = mix_sources(docs).where("taken > 0").groupBy(F.col("doc_id").alias(key)).agg(F.min(F.struct("virtual_time", "size", "taken")).alias(name))
    return docs.join(mix, docs["doc_id"].eqNullSafe(mix[key])).drop(key).sort(f"{name}.virtual_time")
