"""Finding payloads stored more than once (client retries, broker redeliveries).

Payloads can be tens of kilobytes, so they are not used as a shuffle key.
Each payload is keyed by its SHA-256 digest and byte length; the grouping,
counting and time range run over those narrow keys. Only the repeated groups,
usually a few percent, are then written and joined back to fetch one copy of
their text. As their size is then known, Spark itself broadcasts a small table
of groups and shuffles for a large one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.session import new_work_dir


def payload_key(payload: Column) -> list[Column]:
    return [F.sha2(payload.cast("binary"), 256).alias("_digest"), F.length(payload.cast("binary")).alias("_bytes")]


def repeated_payloads(
    df: DataFrame,
    payload: str,
    id_cols: list[str],
    time_col: str,
    min_copies: int = 2,
    ids_unique: bool = False,
) -> DataFrame:
    """Groups of equal payloads held by at least ``min_copies`` distinct ids.

    ``ids_unique`` says each id occurs on one row only (a topic's records),
    so no de-duplication of ids is needed.

    Returns the payload, ``copies`` (distinct ids), the smallest and largest id
    (``first_id``, ``last_id`` as structs of ``id_cols``) and the earliest and
    latest ``time_col`` values (``first_time``, ``last_time``).
    """
    ids = F.struct(*id_cols)
    keyed = df.select(*id_cols, time_col, *payload_key(F.col(payload)))
    # Rows repeated under one id are copies (equal in every column): count them
    # once. Inputs whose ids never repeat skip this shuffle.
    per_id = keyed if ids_unique else keyed.distinct()
    groups = (
        per_id.groupBy("_digest", "_bytes")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(ids).alias("first_id"),
            F.max(ids).alias("last_id"),
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
        )
        .where(F.col("copies") >= min_copies)
    )
    spark, folder = df.sparkSession, new_work_dir(df.sparkSession, "repeats")
    groups.write.parquet(folder)
    lookup = spark.read.schema(groups.schema).parquet(folder)

    texts = df.select(F.struct(*id_cols).alias("_id"), F.col(payload).alias("_payload"), *payload_key(F.col(payload)))
    joined = texts.join(
        lookup,
        (texts["_id"] == lookup["first_id"]) & (texts["_digest"] == lookup["_digest"]) & (texts["_bytes"] == lookup["_bytes"]),
        "inner",
    )
    # The first id may sit on several identical log lines; those rows are equal.
    return joined.select(
        F.col("_payload").alias(payload), "copies", "first_id", "last_id", "first_time", "last_time"
    ).distinct()
