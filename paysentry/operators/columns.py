"""Column-level steps: tolerant drops and the label strip."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paysentry.schema import LABEL_COLUMNS, NON_MODEL_COLUMNS


def drop_columns(df: DataFrame, columns) -> DataFrame:
    """Drop the named columns; names the frame lacks are skipped.

    Names are matched exactly (case counts), so a column that merely differs in
    case is never removed by accident.
    """
    present = set(df.columns)
    return df.select(*[c for c in df.columns if c not in set(columns)]) if present & set(columns) else df


def strip_labels(df: DataFrame) -> DataFrame:
    """Remove isFraud and isFlaggedFraud before scoring, if present."""
    return drop_columns(df, LABEL_COLUMNS)


def drop_non_model_columns(df: DataFrame) -> DataFrame:
    """Remove the columns the model never sees: names, the upstream flag and type."""
    return drop_columns(df, NON_MODEL_COLUMNS)
