"""Writing and reading the silver and gold layers.

Each layer is one Parquet dataset partitioned by ``ds``. A rerun replaces only
the days it writes (dynamic partition overwrite), so a daily job and a
backfill can share one layer, and a retried job leaves no extra rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_days(df: DataFrame, path: str, partition_col: str = "ds", observation: Observation | None = None) -> None:
    """Replace the ``partition_col`` partitions present in ``df`` under ``path``.

    When an ``Observation`` is given, the written row count is recorded on the
    same pass as ``rows_written``.
    """
    if observation is not None:
        df = df.observe(observation, F.count(F.lit(1)).alias("rows_written"))
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def cluster_by_day(df: DataFrame, partition_col: str = "ds") -> DataFrame:
    """Range-partition rows by day, then by a hash of the whole row, before a many-day write.

    Each task then holds a contiguous run of days, so a write partitioned by
    day makes about one file per task instead of one per task and day; the
    row hash splits even a very large day evenly across tasks. The hash is
    deterministic, so a retried task gets the same rows.
    """
    return df.repartitionByRange(F.col(partition_col), F.xxhash64(*[F.col(c) for c in df.columns]))


def read_days(spark: SparkSession, path: str, columns: list[str], partition_col: str = "ds", days=None) -> DataFrame:
    """Read a layer back in the given column order, optionally only some days."""
    df = spark.read.parquet(path)
    if days is not None:
        df = df.where(F.col(partition_col).isin(list(days)))
    return df.select(*columns)


def write_split(df: DataFrame, path: str, flag_col: str) -> None:
    """Write valid and rejected rows in one pass, as ``flag_col=true|false`` folders."""
    df.write.mode("overwrite").partitionBy(flag_col).parquet(path)
