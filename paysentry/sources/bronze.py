"""Reading the bronze transfer drops.

Bronze is Parquet with one ``ds`` value per daily drop. It may be stored as
``ds=YYYY-MM-DD`` directories (partition pruning) or as files holding a ``ds``
column (the filter is pushed into the Parquet scan); both read the same way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.schema import BRONZE_SCHEMA


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """The whole bronze table with the declared column types, values unchanged."""
    raw = spark.read.parquet(path)
    return conform(raw, BRONZE_SCHEMA)


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types.

    A column the input already has in the right type is passed through
    untouched, so the cast costs nothing on well-typed files.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name not in have:
            raise ValueError(f"input lacks column {f.name!r}")
        c = F.col(f.name)
        cols.append(c if have[f.name] == f.dataType else c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def as_date(ds) -> dt.date:
    if isinstance(ds, dt.datetime):
        return ds.date()
    if isinstance(ds, dt.date):
        return ds
    return dt.date.fromisoformat(str(ds))


def daily_scan(spark: SparkSession, path: str, ds) -> DataFrame:
    """One day's bronze rows, every column kept; a day with no rows is an error.

    Raises ``FileNotFoundError`` rather than returning an empty frame, so a
    missing drop stops the daily job before anything is written.
    """
    day = as_date(ds)
    rows = read_bronze(spark, path).where(F.col("ds") == F.lit(day))
    if rows.isEmpty():
        raise FileNotFoundError(f"no bronze data for ds={day.isoformat()} under {path}")
    return rows
