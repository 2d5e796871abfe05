"""Export published tables to a relational database for reporting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
                mode: str = "overwrite", prefix: str = "") -> None:
    """Write each table over JDBC as ``prefix + name``. Executors write their
    partitions in parallel; ``properties`` carries the driver class, the user and
    options such as ``batchsize`` and ``numPartitions``."""
    for name, df in tables.items():
        df.write.jdbc(url=url, table=f"{prefix}{name}", mode=mode, properties=properties)
