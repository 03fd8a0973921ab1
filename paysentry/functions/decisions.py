"""Decision rules shared by the batch, request and stream paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysentry.schema import DECISION_DIGITS, DECISION_THRESHOLD, MESSAGE_FIELDS, RISKY_TYPES


def is_risky(type_col: Column | str = "type", risky_types=RISKY_TYPES) -> Column:
    """True only for an exact, case-sensitive, untrimmed risky type; NULL type is not risky."""
    c = F.col(type_col) if isinstance(type_col, str) else type_col
    return F.coalesce(c.isin(*risky_types), F.lit(False))


def gated_probability(probability: Column, risky: Column) -> Column:
    """The model probability for risky kinds, 0.0 for every other kind."""
    return F.when(risky, probability).otherwise(F.lit(0.0))


def rounded_probability(probability: Column, digits: int = DECISION_DIGITS) -> Column:
    """Probability rounded to ``digits`` places, halves to even (on the decimal value)."""
    return F.bround(probability, digits)


def rounded_prediction(rounded: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """1 when the rounded probability exceeds the threshold, else 0."""
    return F.when(rounded > F.lit(threshold), 1).otherwise(0).cast("int")


def decision_label(prediction: Column) -> Column:
    return F.when(prediction == 1, F.lit("FRAUD")).otherwise(F.lit("NOT FRAUD"))


def alert_flag(probability: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Stream rule: alert when the unrounded probability exceeds the threshold."""
    return probability > F.lit(threshold)


def predicted_class(probability: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """0/1 class of an unrounded probability; never NULL for a scored row."""
    return F.when(probability > F.lit(threshold), 1).otherwise(0).cast("int")


def contract_errors(c=F.col) -> Column:
    """Failing fields of a typed record, in contract order.

    A field fails when it is NULL; amount also fails when NaN or not > 0.
    NaN or negative balances, any step value and any type text pass.
    """
    checks = []
    for name in MESSAGE_FIELDS:
        bad = c(name).isNull()
        if name == "amount":
            bad = bad | F.isnan(c(name)) | (c(name) <= F.lit(0.0))
        checks.append(F.when(bad, F.lit(name)))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())
