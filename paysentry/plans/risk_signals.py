"""Account-level fraud signals over bronze: mule fan-in, sender bursts, account drains.

Each is a grouped aggregate with a map-side partial step. Distinct senders per
receiver are counted exactly by first collapsing (day, receiver, sender)
triples, so a receiver holding a large share of all transfers (a busy
merchant) never has its rows gathered in one task.

A transfer that was delivered more than once counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions.features import nan_to_null
from paysentry.plans.bronze_jobs import bronze
from paysentry.schema import SILVER_COLUMNS


def one_row_per_transfer(df: DataFrame) -> DataFrame:
    """Collapse repeated deliveries: rows equal in all but the labels, of which the highest isFraud stays."""
    return df.groupBy(*SILVER_COLUMNS).agg(F.max("isFraud").alias("isFraud"))


def receiver_fan_in(df: DataFrame, min_senders: int = 3) -> DataFrame:
    """Receivers reached by at least ``min_senders`` distinct senders in one drop.

    Output per (ds, nameDest): senders (distinct non-NULL nameOrig), transfers,
    amount_sum (NaN and NULL skipped), fraud_rows and whether the receiver is a
    merchant account (``M`` prefix).
    """
    present = one_row_per_transfer(df.where(F.col("nameDest").isNotNull()))
    per_pair = present.groupBy("ds", "nameDest", "nameOrig").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(nan_to_null(F.col("amount"))).alias("amount"),
        F.count_if(F.col("isFraud") == 1).alias("fraud"),
    )
    per_receiver = per_pair.groupBy("ds", "nameDest").agg(
        F.count("nameOrig").alias("senders"),
        F.sum("n").alias("transfers"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount_sum"),
        F.sum("fraud").cast("bigint").alias("fraud_rows"),
    )
    return per_receiver.where(F.col("senders") >= min_senders).select(
        "ds",
        "nameDest",
        F.col("nameDest").startswith("M").alias("is_merchant"),
        F.col("senders").cast("bigint"),
        F.col("transfers").cast("bigint"),
        "amount_sum",
        "fraud_rows",
    )


def sender_velocity(df: DataFrame, min_transfers: int = 3) -> DataFrame:
    """Senders making at least ``min_transfers`` transfers within one hour (step)."""
    present = one_row_per_transfer(df.where(F.col("nameOrig").isNotNull() & F.col("step").isNotNull()))
    # Two plain aggregations instead of a mixed distinct one, which Spark would
    # expand by copying every row before the shuffle.
    per_pair = present.groupBy("nameOrig", "step", "nameDest").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(nan_to_null(F.col("amount"))).alias("amount"),
        F.count_if(F.col("isFraud") == 1).alias("fraud"),
    )
    per_hour = per_pair.groupBy("nameOrig", "step").agg(
        F.sum("n").cast("bigint").alias("transfers"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount_sum"),
        F.count("nameDest").alias("receivers"),
        F.sum("fraud").cast("bigint").alias("fraud_rows"),
    )
    return per_hour.where(F.col("transfers") >= min_transfers).select(
        "nameOrig", "step", "transfers", "amount_sum", F.col("receivers").cast("bigint"), "fraud_rows"
    )


def account_drains(df: DataFrame, empty_limit: float = 0.01) -> DataFrame:
    """Per drop and type: transfers that empty a funded sender account, and how many are labelled fraud."""
    old, new = nan_to_null(F.col("oldbalanceOrg")), nan_to_null(F.col("newbalanceOrig"))
    drained = F.coalesce((old > F.lit(0.0)) & (new <= F.lit(empty_limit)), F.lit(False))
    return df.groupBy("ds", "type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(drained).cast("bigint").alias("drained_rows"),
        F.count_if(drained & (F.col("isFraud") == 1)).cast("bigint").alias("drained_fraud_rows"),
        F.count_if(~drained & (F.col("isFraud") == 1)).cast("bigint").alias("other_fraud_rows"),
    )


def mule_chains(df: DataFrame, hours: int = 24) -> DataFrame:
    """Receivers of labelled fraud that send money on within ``hours`` hours.

    Output per (mule, step_in): fraud transfers received in that hour and their
    amount, and the mule's own transfers in steps step_in .. step_in + hours
    with their amount and how many were cash-outs.

    Both sides are first aggregated per (account, hour), so a busy account is
    one row per hour. Each fraud hour is then expanded to the ``hours + 1``
    hours of its window and equi-joined to the outgoing hours: the fan-out is
    bounded by the window length, never by how many transfers share an
    account, and no pairs of individual transfers are formed.
    """
    amount = nan_to_null(F.col("amount"))
    frauds = df.where((F.col("isFraud") == 1) & F.col("nameDest").isNotNull() & F.col("step").isNotNull())
    fraud_in = (
        one_row_per_transfer(frauds)
        .groupBy(F.col("nameDest").alias("mule"), F.col("step").alias("step_in"))
        .agg(F.count(F.lit(1)).alias("fraud_in"), F.coalesce(F.sum(amount), F.lit(0.0)).alias("fraud_amount"))
    )
    # Of all senders, only those that received fraud matter.
    sent_on = df.where(F.col("step").isNotNull()).join(frauds.select(F.col("nameDest").alias("nameOrig")), "nameOrig", "left_semi")
    out_hours = (
        one_row_per_transfer(sent_on)
        .groupBy(F.col("nameOrig").alias("mule"), F.col("step").alias("step_out"))
        .agg(
            F.count(F.lit(1)).alias("n_out"),
            F.coalesce(F.sum(amount), F.lit(0.0)).alias("amount_out"),
            F.count_if(F.col("type") == "CASH_OUT").alias("cash_out"),
        )
    )
    # BIGINT so a window near the top of the INT range cannot overflow.
    start = F.col("step_in").cast("bigint")
    windows = fraud_in.withColumn("step_out", F.explode(F.sequence(start, start + F.lit(hours))))
    out_hours = out_hours.withColumn("step_out", F.col("step_out").cast("bigint"))
    joined = windows.join(out_hours, ["mule", "step_out"], "left")
    return joined.groupBy("mule", "step_in").agg(
        F.first("fraud_in").cast("bigint").alias("fraud_in"),
        F.first("fraud_amount").alias("fraud_amount"),
        F.coalesce(F.sum("n_out"), F.lit(0)).cast("bigint").alias("onward_transfers"),
        F.coalesce(F.sum("amount_out"), F.lit(0.0)).alias("onward_amount"),
        F.coalesce(F.sum("cash_out"), F.lit(0)).cast("bigint").alias("onward_cash_outs"),
    )


def mule_chains_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mule signal: fraud receivers and what they send on within a day."""
    return mule_chains(bronze(spark, tables_dir))


def receiver_fan_in_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mule-account signal: receivers reached by several distinct senders in one drop."""
    return receiver_fan_in(bronze(spark, tables_dir))


def sender_velocity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Burst signal: senders with several transfers in one hour."""
    return sender_velocity(bronze(spark, tables_dir))


def account_drains_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain profile: how often transfers empty a funded account, and the fraud among them."""
    return account_drains(bronze(spark, tables_dir))


# Reference SQL (DuckDB dialect).
_MOVED = "moved AS (SELECT " + ", ".join(SILVER_COLUMNS) + ", MAX(isFraud) AS isFraud FROM transfers GROUP BY ALL)"

RECEIVER_FAN_IN_SQL = f"""
WITH {_MOVED}
SELECT ds, nameDest, starts_with(nameDest, 'M') AS is_merchant, COUNT(DISTINCT nameOrig) AS senders,
       COUNT(*) AS transfers, COALESCE(SUM(amount) FILTER (WHERE NOT isnan(amount)), 0.0) AS amount_sum,
       COUNT(*) FILTER (WHERE isFraud = 1) AS fraud_rows
FROM moved WHERE nameDest IS NOT NULL
GROUP BY ds, nameDest HAVING COUNT(DISTINCT nameOrig) >= 3
"""

SENDER_VELOCITY_SQL = f"""
WITH {_MOVED}
SELECT nameOrig, step, COUNT(*) AS transfers, COALESCE(SUM(amount) FILTER (WHERE NOT isnan(amount)), 0.0) AS amount_sum,
       COUNT(DISTINCT nameDest) AS receivers, COUNT(*) FILTER (WHERE isFraud = 1) AS fraud_rows
FROM moved WHERE nameOrig IS NOT NULL AND step IS NOT NULL
GROUP BY nameOrig, step HAVING COUNT(*) >= 3
"""

ACCOUNT_DRAINS_SQL = """
WITH t AS (
  SELECT ds, type, isFraud,
         COALESCE(CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END > 0
                  AND CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END <= 0.01, false) AS drained
  FROM transfers
)
SELECT ds, type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE drained) AS drained_rows,
       COUNT(*) FILTER (WHERE drained AND isFraud = 1) AS drained_fraud_rows,
       COUNT(*) FILTER (WHERE NOT drained AND isFraud = 1) AS other_fraud_rows
FROM t GROUP BY ds, type
"""

MULE_CHAINS_SQL = f"""
WITH {_MOVED}, fraud_in AS (
  SELECT nameDest AS mule, step AS step_in, COUNT(*) AS fraud_in,
         COALESCE(SUM(amount) FILTER (WHERE NOT isnan(amount)), 0.0) AS fraud_amount
  FROM moved WHERE isFraud = 1 AND nameDest IS NOT NULL AND step IS NOT NULL
  GROUP BY nameDest, step
), onward AS (
  SELECT f.mule, f.step_in, COUNT(t.step) AS onward_transfers,
         COALESCE(SUM(t.amount) FILTER (WHERE NOT isnan(t.amount)), 0.0) AS onward_amount,
         COUNT(t.step) FILTER (WHERE t.type = 'CASH_OUT') AS onward_cash_outs
  FROM fraud_in f
  LEFT JOIN moved t ON t.nameOrig = f.mule AND t.step BETWEEN f.step_in AND f.step_in + 24
  GROUP BY f.mule, f.step_in
)
SELECT f.mule, f.step_in, f.fraud_in, f.fraud_amount, o.onward_transfers, o.onward_amount, o.onward_cash_outs
FROM fraud_in f JOIN onward o USING (mule, step_in)
"""
