"""Validation of raw decision-request bodies against the seven-field contract.

Bodies are parsed once with ``from_json`` into VARIANT fields, which keep each
value's JSON kind (integer, decimal, double, string, null) while decoding
escapes. The contract rules are then plain column expressions, so validation
runs in the JVM inside generated code with no Python worker.

Rules per field (a missing key or JSON null always fails):

- step: a JSON integer, a number with zero fraction, or a string of an
  optional sign and digits; within 32-bit range.
- type: any JSON string, kept as decoded (empty, padded, lower case pass).
- amount: a JSON number or a string holding a decimal number, and > 0
  (NaN fails).
- balances: a JSON number (NaN included) or a string holding a decimal number.

A body that is not one JSON object fails as ``body`` with every field NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.functions.json_text import PARSE_OPTIONS, has_trailing_text
from paysentry.schema import MESSAGE_FIELDS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

_DIGITS = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

BODY_SCHEMA = ", ".join(f"{name} VARIANT" for name in MESSAGE_FIELDS) + ", _corrupt STRING"


def parse_body(body: Column) -> Column:
    """Struct of VARIANT fields plus ``_corrupt`` (the text, when it is not one JSON object)."""
    return F.from_json(body, BODY_SCHEMA, PARSE_OPTIONS)


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _get(v: Column, type_name: str) -> Column:
    return F.try_variant_get(v, "$", type_name)


def _in_int_range(x: Column) -> Column:
    return (x >= F.lit(INT_MIN)) & (x <= F.lit(INT_MAX))


def with_checked_fields(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Append each field's typed value (NULL unless it passes) and ``bad_fields`` in contract order.

    The body is parsed once into a column, and each field's JSON kind and text
    are taken once, so no value is parsed or inspected twice per row.
    """
    parsed = df.withColumn("__body", parse_body(F.col(body_col)))
    p = F.col("__body")
    staged = parsed.withColumns(
        {
            "__is_object": p.isNotNull() & p.getField("_corrupt").isNull() & ~has_trailing_text(F.col(body_col)),
            **{f"__kind_{n}": _kind(p.getField(n)) for n in MESSAGE_FIELDS},
            **{f"__text_{n}": _get(p.getField(n), "string") for n in MESSAGE_FIELDS},
            **{f"__double_{n}": _get(p.getField(n), "double") for n in MESSAGE_FIELDS if n not in ("type",)},
        }
    )
    values = {
        "step": _step_from(F.col("__kind_step"), F.col("__text_step"), F.col("__double_step")),
        "type": F.when(F.col("__kind_type") == "STRING", F.col("__text_type")),
        "amount": _positive(_number_from(F.col("__kind_amount"), F.col("__text_amount"), F.col("__double_amount"))),
    }
    for n in MESSAGE_FIELDS[3:]:
        values[n] = _number_from(F.col(f"__kind_{n}"), F.col(f"__text_{n}"), F.col(f"__double_{n}"))
    is_object = F.col("__is_object")
    typed = staged.withColumns({n: F.when(is_object, v) for n, v in values.items()})
    field_errors = F.filter(
        F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in MESSAGE_FIELDS]), lambda x: x.isNotNull()
    )
    checked = typed.withColumn("bad_fields", F.when(is_object, field_errors).otherwise(F.array(F.lit("body"))))
    return checked.drop(*[c for c in checked.columns if c.startswith("__")])


def _step_from(kind: Column, text: Column, dbl: Column) -> Column:
    integral_decimal = F.when(kind.startswith("DECIMAL") & text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))
    integral_double = F.when(
        (kind == "DOUBLE") & ~F.isnan(dbl) & (F.abs(dbl) <= F.lit(float(2**53))) & (dbl == F.floor(dbl)),
        dbl.cast("bigint"),
    )
    digits = F.when((kind == "STRING") & text.rlike(_DIGITS), text.try_cast("bigint"))
    value = F.coalesce(F.when(kind == "BIGINT", text.try_cast("bigint")), integral_decimal, integral_double, digits)
    return F.when(_in_int_range(value), value.cast("int"))


def _number_from(kind: Column, text: Column, dbl: Column) -> Column:
    numeric = (kind == "BIGINT") | kind.startswith("DECIMAL") | (kind == "DOUBLE")
    return F.when(numeric, dbl).when((kind == "STRING") & text.rlike(_DECIMAL), text.try_cast("double"))


def _positive(x: Column) -> Column:
    return F.when(~F.isnan(x) & (x > F.lit(0.0)), x)
