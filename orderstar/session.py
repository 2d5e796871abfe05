"""Session settings the jobs rely on, and where they write."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "orderstar.warehouse.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """All stored and parsed instants are UTC; day and hour keys follow the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def keep_last_of_repeated_keys(spark: SparkSession) -> None:
    """JSON allows an object to repeat a key. Spark refuses such text unless told to keep the last value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def build_session(master: str | None = None, app_name: str = "orderstar") -> SparkSession:
    """A session with UTC time, adaptive execution and skew-join handling on."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    spark = (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    return spark


def warehouse_root(spark: SparkSession) -> str:
    """The shared folder jobs write to: ``orderstar.warehouse.dir`` if set, else
    a subfolder of the cluster's ``spark.checkpoint.dir``, else of the SQL
    warehouse directory. On a cluster the last must not lie on a machine's own
    disk, where executors would not find each other's files."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/") + "/orderstar"
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    check_shared(warehouse, spark.sparkContext.master)
    return warehouse + "/orderstar"


def check_shared(folder: str, master: str) -> None:
    """Raise an error if the folder is on a local disk although executors run elsewhere."""
    if re.match(r"(file:|/)", folder) and not re.match(r"local(\[|$)", master):
        raise ValueError(f"{folder} is local to one machine: set {WAREHOUSE_CONF} or spark.checkpoint.dir to a folder that all executors share")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the warehouse root for one run of a job."""
    return f"{warehouse_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
