"""From raw documents to a training mix, in stages that each write a table.

``STAGES`` lists (name, function). Each function takes the session, the documents
that the stage before has kept, and the folder of the input tables, and returns
the documents to go on with. ``run`` writes every stage's result under the
cluster's shared folder and reads it back, so a lost executor never costs more
than the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderstar.llm import decontaminate, mixing, quality, secrets, simhash, tables


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text scores below the quality threshold."""
    tables.ready(spark)
    return quality.keep_good_documents(docs, tables.read(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.drop_contaminated(docs, tables.read(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets inside the texts; every document stays."""
    return secrets.redact_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their target weights, in the order of the mix."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents.

    The result has each document once, in the order in which the mix first takes it.
    Sources get their target shares only if readers take as many words from each
    document as ``mix.taken`` says: if that is more than ``mix.size``, the document is
    read once in full and then again for the rest; if it is less, it is cut there.
    """
    docs, scratch = tables.read(spark, folder, "documents"), tables.Scratch(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = scratch.save(stage(spark, docs, folder), f"stage{number}")
    return docs
