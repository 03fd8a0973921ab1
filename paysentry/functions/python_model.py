"""Any Python scoring function as a column, for batch and streaming queries.

The stored tree models score as native expressions; this wrapper is for a
caller's own model object (anything with a ``predict_proba``-like function
over a pandas frame). Rows travel to the Python worker in Arrow batches, one
vectorised call per batch, never one call per row.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentry.functions.features import feature_columns
from paysentry.schema import MESSAGE_FIELDS, MODEL_FEATURES


def model_udf(score: Callable[[pd.DataFrame], "pd.Series | list"], columns: list[str]):
    """Wrap ``score(frame) -> class-1 probabilities`` as a pandas UDF over ``columns``."""

    @F.pandas_udf(T.DoubleType())
    def apply(*series: pd.Series) -> pd.Series:
        frame = pd.concat(list(series), axis=1)
        frame.columns = columns
        return pd.Series(score(frame), index=frame.index, dtype="float64")

    def call(*cols: Column) -> Column:
        return apply(*cols)

    return call


def model_probability(score: Callable[[pd.DataFrame], "pd.Series | list"], with_features: bool = True) -> Column:
    """Class-1 probability of a Python model over the seven fields (and the four derived features)."""
    names = list(MODEL_FEATURES) if with_features else [f for f in MESSAGE_FIELDS if f != "type"]
    derived = feature_columns()
    cols = [derived[n] if n in derived else F.col(n) for n in names]
    return model_udf(score, names)(*[c.cast("double") for c in cols])
