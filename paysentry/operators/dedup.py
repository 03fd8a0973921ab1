"""Whole-row distinct with missing values treated as equal.

Two rows are equal when every column is equal, where NULL equals NULL, NaN
equals NaN and, in double columns, NULL equals NaN. Text compares exactly.
Double NaN is therefore rewritten to NULL before the distinct, and the output
holds NULL for it.

Spark plans the distinct as a hash aggregate with a map-side partial step, so
exact copies inside an input split collapse before the shuffle; the shuffle key
is the whole row, so a hot account or merchant does not concentrate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentry.functions.features import nan_to_null


def normalize_missing(df: DataFrame) -> DataFrame:
    """Rewrite NaN to NULL in every floating-point column, keeping column order."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(nan_to_null(F.col(f.name)).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct over all columns with NULL and NaN merged in doubles."""
    return normalize_missing(df).distinct()
