"""Jobs over the bronze transfer table: reading, cleaning steps and profiles.

Each job takes a session and the folder holding the tables, and returns a
DataFrame. Jobs that must write (the validation split) write under a fresh
folder beneath the session's checkpoint root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions.decisions import contract_errors
from paysentry.functions.features import with_balance_features
from paysentry.operators import profiles
from paysentry.operators.columns import drop_non_model_columns, strip_labels
from paysentry.operators.dedup import distinct_rows
from paysentry.schema import BRONZE_COLUMNS
from paysentry.session import new_work_dir, table_path
from paysentry.sources import bronze as bronze_src
from paysentry.sources.lake import write_split


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze transfer table of a tables folder, with declared types."""
    return bronze_src.read_bronze(spark, table_path(tables_dir, "transfers"))


def latest_day(spark: SparkSession, tables_dir: str) -> dt.date:
    """The most recent drop present in bronze: the default day of daily jobs."""
    day = bronze(spark, tables_dir).select(F.max("ds")).first()[0]
    if day is None:
        raise FileNotFoundError(f"bronze under {tables_dir} holds no drops")
    return day


def first_of_last_days(transfers: DataFrame, days: int) -> dt.date | None:
    """The earliest of the last ``days`` drops present, where a split into earlier and later drops begins."""
    return transfers.select("ds").distinct().orderBy(F.desc("ds")).limit(days).agg(F.min("ds")).first()[0]


def read_bronze_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole bronze table with the declared types, values unchanged."""
    return bronze(spark, tables_dir)


def daily_scan(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """One drop's rows, all columns; raises FileNotFoundError for an absent day."""
    day = ds if ds is not None else latest_day(spark, tables_dir)
    return bronze_src.daily_scan(spark, table_path(tables_dir, "transfers"), day)


def dedup_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-row distinct over all twelve columns, NULL and NaN merged in doubles."""
    return distinct_rows(bronze(spark, tables_dir))


def strip_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze row without isFraud and isFlaggedFraud."""
    return strip_labels(bronze(spark, tables_dir))


def drop_non_model_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze row without the columns the model never sees."""
    return drop_non_model_columns(bronze(spark, tables_dir))


def balance_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze row plus the four balance-consistency features."""
    return with_balance_features(bronze(spark, tables_dir))


def inference_stamp(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Every bronze row stamped with one run time, taken once on the driver."""
    stamp = run_ts or dt.datetime.now(dt.timezone.utc)
    return bronze(spark, tables_dir).withColumn("inference_timestamp", F.lit(stamp).cast("timestamp"))


def with_contract_check(df: DataFrame) -> DataFrame:
    """Append bad_fields (contract order) and valid."""
    return df.withColumn("bad_fields", contract_errors()).withColumn("valid", F.size("bad_fields") == 0)


def validate_transfers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check bronze rows against the seven-field contract; write valid and rejected rows.

    Both sides are written in one pass as ``valid=true`` and ``valid=false``
    folders; the result is read back from what was written.
    """
    out = out_dir or new_work_dir(spark, "validated-transfers")
    checked = with_contract_check(bronze(spark, tables_dir))
    write_split(checked, out, "valid")
    back = spark.read.schema(checked.schema).parquet(out)
    return back.select(*BRONZE_COLUMNS, F.col("valid").cast("boolean").alias("valid"), "bad_fields")


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered in a drop other than the day of their hour, with step_day and days_late."""
    return profiles.late_arrivals(bronze(spark, tables_dir))


def daily_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-drop data-quality profile: repeats, missing values, bad amounts, odd types, late rows, fraud labels."""
    return profiles.daily_quality_report(bronze(spark, tables_dir))


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers delivered more than once with both fraud labels, which silver keeps as two equal rows."""
    return profiles.label_conflicts(bronze(spark, tables_dir))


def label_prevalence_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate per stored type text, to check that only TRANSFER and CASH_OUT carry fraud."""
    return profiles.label_prevalence_by_type(bronze(spark, tables_dir))


def upstream_flag_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of the upstream rule flag with the fraud label, four cells."""
    return profiles.pair_counts(bronze(spark, tables_dir), "isFraud", "isFlaggedFraud", "actual", "flagged")


def daily_volume_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, money moved and labelled fraud per drop and stored type text."""
    return profiles.daily_volume_by_type(bronze(spark, tables_dir))


def distinct_senders_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows and approximate distinct senders (within a few percent) per drop."""
    return profiles.distinct_senders(bronze(spark, tables_dir))


def top_receivers(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The receivers with the most transfers, showing key skew."""
    return profiles.top_counts(bronze(spark, tables_dir), "nameDest", k, "rows")


def amount_quantiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per stored type text."""
    return profiles.quantiles_by_group(bronze(spark, tables_dir), "type", "amount", (0.5, 0.9, 0.99), 10000)


# Reference SQL (DuckDB dialect, tables as views under their names) stating what
# each job returns; the test suite compares the jobs with them.

BRONZE_COLUMNS_SQL = (
    "step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest, "
    "isFraud, isFlaggedFraud, ds"
)

READ_BRONZE_TYPED_SQL = f"SELECT {BRONZE_COLUMNS_SQL} FROM transfers"

STRIP_LABELS_SQL = """
SELECT step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest, ds
FROM transfers
"""

DROP_NON_MODEL_COLUMNS_SQL = """
SELECT step, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest, isFraud, ds FROM transfers
"""

DEDUP_TRANSFERS_SQL = """
SELECT DISTINCT step, type,
       CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, nameOrig,
       CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
       CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, nameDest,
       CASE WHEN isnan(oldbalanceDest) THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
       CASE WHEN isnan(newbalanceDest) THEN NULL ELSE newbalanceDest END AS newbalanceDest,
       isFraud, isFlaggedFraud, ds
FROM transfers
"""

BALANCE_FEATURES_SQL = f"""
WITH clean AS (
  SELECT *,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a_,
         CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oo_,
         CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS no_,
         CASE WHEN isnan(oldbalanceDest) THEN NULL ELSE oldbalanceDest END AS od_,
         CASE WHEN isnan(newbalanceDest) THEN NULL ELSE newbalanceDest END AS nd_
  FROM transfers
)
SELECT {BRONZE_COLUMNS_SQL},
       (no_ + a_) - oo_ AS errorBalanceOrig,
       (od_ + a_) - nd_ AS errorBalanceDest,
       CAST(CASE WHEN no_ <= 0.01 THEN 1 ELSE 0 END AS TINYINT) AS is_account_empty,
       CAST(CASE WHEN (od_ + a_) - nd_ > 10000 THEN 1 ELSE 0 END AS TINYINT) AS is_error_destiny_suspicious
FROM clean
"""

LATE_ARRIVALS_SQL = f"""
WITH d AS (
  SELECT *, CAST(DATE '2026-04-01' + CAST(floor((step - 1) / 24) AS INTEGER) AS DATE) AS step_day FROM transfers
)
SELECT {BRONZE_COLUMNS_SQL}, step_day, CAST(ds - step_day AS INTEGER) AS days_late
FROM d WHERE step IS NOT NULL AND ds <> step_day
"""

DAILY_QUALITY_REPORT_SQL = """
WITH n AS (
  SELECT step, type,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, nameOrig,
         CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
         CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, nameDest,
         CASE WHEN isnan(oldbalanceDest) THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
         CASE WHEN isnan(newbalanceDest) THEN NULL ELSE newbalanceDest END AS newbalanceDest,
         isFraud, isFlaggedFraud, ds
  FROM transfers
), per_day AS (
  SELECT ds, COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE step IS NULL OR type IS NULL OR amount IS NULL OR oldbalanceOrg IS NULL
                          OR newbalanceOrig IS NULL OR oldbalanceDest IS NULL OR newbalanceDest IS NULL) AS missing_rows,
         COUNT(*) FILTER (WHERE amount <= 0) AS nonpositive_amount_rows,
         COUNT(*) FILTER (WHERE type IS NOT NULL
                          AND type NOT IN ('CASH_OUT', 'PAYMENT', 'CASH_IN', 'TRANSFER', 'DEBIT')) AS odd_type_rows,
         COUNT(*) FILTER (WHERE step IS NOT NULL
                          AND DATE '2026-04-01' + CAST(floor((step - 1) / 24) AS INTEGER) < ds) AS late_rows,
         COUNT(*) FILTER (WHERE isFraud = 1) AS fraud_rows
  FROM n GROUP BY ds
), distinct_day AS (
  SELECT ds, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM n) GROUP BY ds
)
SELECT p.ds, p.rows, d.distinct_rows, p.missing_rows, p.nonpositive_amount_rows, p.odd_type_rows,
       p.late_rows, p.fraud_rows
FROM per_day p JOIN distinct_day d USING (ds)
"""

LABEL_CONFLICTS_SQL = """
WITH n AS (
  SELECT step, type,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, nameOrig,
         CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
         CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, nameDest,
         CASE WHEN isnan(oldbalanceDest) THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
         CASE WHEN isnan(newbalanceDest) THEN NULL ELSE newbalanceDest END AS newbalanceDest,
         isFraud, ds
  FROM transfers
)
SELECT step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest, ds,
       COUNT(*) FILTER (WHERE isFraud = 1) AS fraud_copies,
       COUNT(*) FILTER (WHERE isFraud = 0) AS legit_copies
FROM n
GROUP BY step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest, ds
HAVING COUNT(*) FILTER (WHERE isFraud = 1) > 0 AND COUNT(*) FILTER (WHERE isFraud = 0) > 0
"""

LABEL_PREVALENCE_BY_TYPE_SQL = """
SELECT type, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE isFraud IN (0, 1)) AS labelled_rows,
       COUNT(*) FILTER (WHERE isFraud = 1) AS fraud_rows,
       CAST(COUNT(*) FILTER (WHERE isFraud = 1) AS DOUBLE)
         / NULLIF(COUNT(*) FILTER (WHERE isFraud IN (0, 1)), 0) AS fraud_rate
FROM transfers GROUP BY type
"""

UPSTREAM_FLAG_CONFUSION_SQL = """
WITH cells AS (SELECT a AS actual, f AS flagged FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(f))
SELECT c.actual, c.flagged, COUNT(t.isFraud) AS rows
FROM cells c LEFT JOIN transfers t ON t.isFraud = c.actual AND t.isFlaggedFraud = c.flagged
GROUP BY c.actual, c.flagged
"""

DAILY_VOLUME_BY_TYPE_SQL = """
SELECT ds, type, COUNT(*) AS rows,
       COALESCE(SUM(amount) FILTER (WHERE NOT isnan(amount)), 0.0) AS amount_sum,
       COUNT(*) FILTER (WHERE isFraud = 1) AS fraud_rows
FROM transfers GROUP BY ds, type
"""

TOP_RECEIVERS_SQL = """
WITH c AS (SELECT nameDest, COUNT(*) AS rows FROM transfers WHERE nameDest IS NOT NULL GROUP BY nameDest),
total AS (SELECT SUM(rows) AS n FROM c)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, CAST(nameDest AS BLOB)) AS INTEGER) AS rank,
       nameDest, rows, rows / n AS share
FROM c, total
ORDER BY rows DESC, CAST(nameDest AS BLOB) LIMIT 20
"""

VALIDATE_TRANSFERS_SQL = f"""
SELECT {BRONZE_COLUMNS_SQL}, len(bad) = 0 AS valid, bad AS bad_fields
FROM (
  SELECT *, list_filter([
      CASE WHEN step IS NULL THEN 'step' END,
      CASE WHEN type IS NULL THEN 'type' END,
      CASE WHEN amount IS NULL OR isnan(amount) OR amount <= 0 THEN 'amount' END,
      CASE WHEN oldbalanceOrg IS NULL THEN 'oldbalanceOrg' END,
      CASE WHEN newbalanceOrig IS NULL THEN 'newbalanceOrig' END,
      CASE WHEN oldbalanceDest IS NULL THEN 'oldbalanceDest' END,
      CASE WHEN newbalanceDest IS NULL THEN 'newbalanceDest' END], lambda x: x IS NOT NULL) AS bad
  FROM transfers
)
"""
