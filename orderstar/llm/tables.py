"""Reading the text tables, batch sizes for Python tasks, and intermediate tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.session import run_folder
from orderstar.sources.tables import read_table

#: Rows of text sent to a Python task at once. Texts can be long, so fewer than Spark's default.
ROWS_PER_BATCH = 1000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, with the session ready for Python tasks on texts."""
    ready(spark)
    return read_table(spark, folder, name)


def ready(spark: SparkSession) -> None:
    """Keep batches for Python tasks small, and let tasks import this package from where
    it lies here; executors on other machines need it installed or sent with ``--py-files``."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    home = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    environment = spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if home not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, home])


class Scratch:
    """Intermediate tables of one run, in a fresh folder that all executors share.

    A written table cuts the lineage: losing an executor costs only its running
    tasks. The folder lies under the cluster's ``spark.checkpoint.dir`` if set.
    Results can still read these tables, so they stay until the operator of the
    cluster clears the run folders; ``drop`` removes those no longer needed.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root, self._made = spark, run_folder(spark, job), set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        if name in self._made:
            self._made.discard(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def free_name(df: DataFrame, name: str) -> str:
    """The name, with underscores in front for as long as the table has such a column."""
    while name.lower() in (c.lower() for c in df.columns):
        name = f"_{name}"
    return name


def numbered(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """(row_id, doc_id, text) with a unique number for each row, in the order of doc_id.

    Unique ids serve as they are. If some repeat or are missing, rows are sorted by
    doc_id, those without one last, and then by text, and numbered anew.
    """
    docs = docs.select("doc_id", "text")
    if not docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").limit(1).count():
        return docs.select(F.col("doc_id").cast("long").alias("row_id"), "doc_id", "text")
    return scratch.save(docs.sort(F.col("doc_id").asc_nulls_last(), "text").select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text"), "numbered")


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether a row's stable fold, the CRC-32 of its key as text, is the given one."""
    return F.crc32(key.cast("string").cast("binary")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, max_rows: int) -> DataFrame:
    """(doc_id, text, label) of at most max_rows labelled documents outside the held-out fold.

    The rows are those with the smallest hashes, so reruns agree. Only the label
    rows are ranked; being at most max_rows, they are broadcast to the documents.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out)
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
