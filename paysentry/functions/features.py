"""Balance-consistency features, as native column expressions.

All four features stay inside whole-stage code generation; batch, stream and
request scoring share these definitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.schema import DERIVED_FEATURES, EMPTY_ACCOUNT_LIMIT, SUSPICIOUS_DEST_ERROR

def null_double() -> Column:
    return F.lit(None).cast("double")


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, null_double())


def error_balance_orig(c=F.col) -> Column:
    """(newbalanceOrig + amount) - oldbalanceOrg; NULL when an operand is NULL or NaN."""
    return (nan_to_null(c("newbalanceOrig")) + nan_to_null(c("amount"))) - nan_to_null(c("oldbalanceOrg"))


def error_balance_dest(c=F.col) -> Column:
    """(oldbalanceDest + amount) - newbalanceDest; NULL when an operand is NULL or NaN."""
    return (nan_to_null(c("oldbalanceDest")) + nan_to_null(c("amount"))) - nan_to_null(c("newbalanceDest"))


def is_account_empty(c=F.col, limit: float = EMPTY_ACCOUNT_LIMIT) -> Column:
    """1 when the sender's new balance is at most ``limit`` (inclusive), else 0; NULL and NaN give 0."""
    return F.when(nan_to_null(c("newbalanceOrig")) <= F.lit(limit), 1).otherwise(0).cast("tinyint")


def is_error_destiny_suspicious(dest_error: Column, limit: float = SUSPICIOUS_DEST_ERROR) -> Column:
    """1 when the receiver's balance error exceeds ``limit`` (strict, signed), else 0; NULL gives 0."""
    return F.when(nan_to_null(dest_error) > F.lit(limit), 1).otherwise(0).cast("tinyint")


def feature_columns(c=F.col) -> dict[str, Column]:
    """The four derived features by name, computed from the raw columns."""
    dest = error_balance_dest(c)
    return {
        "errorBalanceOrig": error_balance_orig(c),
        "errorBalanceDest": dest,
        "is_account_empty": is_account_empty(c),
        "is_error_destiny_suspicious": is_error_destiny_suspicious(dest),
    }


def with_balance_features(df: DataFrame) -> DataFrame:
    """Append the four balance features, keeping every input column."""
    return df.withColumns(feature_columns())


__all__ = [
    "DERIVED_FEATURES",
    "error_balance_dest",
    "error_balance_orig",
    "feature_columns",
    "is_account_empty",
    "is_error_destiny_suspicious",
    "nan_to_null",
    "with_balance_features",
]


def _nn(name: str) -> str:
    return f"nanvl({name}, CAST(NULL AS DOUBLE))"


# The same four features as SQL over ``__THIS__``, for a feature stage that is
# saved and loaded with a fitted pipeline.
FEATURE_SQL = (
    "SELECT *, "
    f"({_nn('newbalanceOrig')} + {_nn('amount')}) - {_nn('oldbalanceOrg')} AS errorBalanceOrig, "
    f"({_nn('oldbalanceDest')} + {_nn('amount')}) - {_nn('newbalanceDest')} AS errorBalanceDest, "
    f"CAST(CASE WHEN {_nn('newbalanceOrig')} <= {EMPTY_ACCOUNT_LIMIT} THEN 1 ELSE 0 END AS TINYINT) AS is_account_empty, "
    f"CAST(CASE WHEN ({_nn('oldbalanceDest')} + {_nn('amount')}) - {_nn('newbalanceDest')} > {SUSPICIOUS_DEST_ERROR} "
    "THEN 1 ELSE 0 END AS TINYINT) AS is_error_destiny_suspicious "
    "FROM __THIS__"
)
