"""The daily batch: bronze drop -> silver (cleaned) -> gold (scored).

Silver is the day's whole-row distinct with the label columns removed; gold is
every silver row scored by the stored model and stamped with one run time.
Both layers are Parquet partitioned by ``ds``; a run replaces only the days it
writes, so reruns and backfills are repeatable.

Gold is scored from the silver that was just written, not from the bronze
plan, so the distinct is computed once and gold's plan is a scan and a
projection with no shuffle.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paysentry.functions import decisions as D
from paysentry.operators import profiles
from paysentry.operators.columns import strip_labels
from paysentry.operators.dedup import distinct_rows
from paysentry.operators.trees import TreeEnsemble, with_probability
from paysentry.plans.scoring_jobs import scored_cte as _scored_cte
from paysentry.schema import SILVER_COLUMNS
from paysentry.session import new_work_dir, table_path
from paysentry.sources import bronze as bronze_src
from paysentry.sources.lake import cluster_by_day, read_days, write_days

log = logging.getLogger(__name__)

GOLD_COLUMNS = [*SILVER_COLUMNS, "prediction_isfraud", "inference_timestamp"]


@dataclass
class BatchResult:
    silver_path: str
    gold_path: str
    days: list
    rows_scored: int


def lake_paths(lake_dir: str) -> tuple[str, str]:
    """Silver and gold folders of a lake root."""
    return f"{lake_dir}/silver", f"{lake_dir}/gold"


def build_silver(bronze_rows: DataFrame) -> DataFrame:
    """Whole-row distinct (labels still included), then the labels removed.

    The distinct is a hash aggregate with a map-side partial step, so even a
    group of copies holding a large share of all rows collapses before the
    shuffle.
    """
    return strip_labels(distinct_rows(bronze_rows)).select(*SILVER_COLUMNS)


def score_silver(silver: DataFrame, model: TreeEnsemble, run_ts: dt.datetime, keep_probability: bool = False) -> DataFrame:
    """Silver rows plus prediction_isfraud and inference_timestamp (and probability on request)."""
    scored = with_probability(silver, model)
    cols = [
        *SILVER_COLUMNS,
        D.predicted_class(F.col("probability")).alias("prediction_isfraud"),
        F.lit(run_ts).cast("timestamp").alias("inference_timestamp"),
    ]
    if keep_probability:
        cols.append(F.col("probability"))
    return scored.select(*cols)


def run_batch(
    spark: SparkSession,
    bronze_path: str,
    model: TreeEnsemble,
    lake_dir: str,
    ds=None,
    run_ts: dt.datetime | None = None,
    keep_probability: bool = False,
) -> BatchResult:
    """Clean and score one drop (``ds`` given) or every drop (``ds`` None) into silver and gold.

    A day with no bronze rows raises ``FileNotFoundError`` before anything is
    written. The number of gold rows written is observed on the write itself.
    """
    silver_path, _ = lake_paths(lake_dir)
    if ds is not None:
        day = bronze_src.as_date(ds)
        rows = bronze_src.daily_scan(spark, bronze_path, day)
        days = [day]
    else:
        rows = bronze_src.read_bronze(spark, bronze_path)
        # Other days that the lake holds are left alone.
        days = _drops(rows)

    silver_rows = build_silver(rows)
    if ds is None:
        # Many days at once: keep each task's output to a run of days.
        silver_rows = cluster_by_day(silver_rows)
    write_days(silver_rows, silver_path)
    return score_days(spark, model, lake_dir, days, run_ts, keep_probability)


def score_days(
    spark: SparkSession,
    model: TreeEnsemble,
    lake_dir: str,
    days: list,
    run_ts: dt.datetime | None = None,
    keep_probability: bool = False,
) -> BatchResult:
    """Score the lake's silver rows of ``days`` into gold, replacing these days only."""
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    silver_path, gold_path = lake_paths(lake_dir)
    silver = read_days(spark, silver_path, SILVER_COLUMNS, days=days)
    silver = silver.withColumn("ds", F.col("ds").cast("date"))
    written = Observation("gold")
    write_days(score_silver(silver, model, run_ts, keep_probability), gold_path, observation=written)
    count = int(written.get.get("rows_written", 0))
    log.info("gold rows written: %d (days: %s)", count, days)
    return BatchResult(silver_path, gold_path, days, count)


def read_gold(spark: SparkSession, result: BatchResult, keep_probability: bool = False) -> DataFrame:
    """The gold rows a batch run wrote, for its days."""
    cols = GOLD_COLUMNS + (["probability"] if keep_probability else [])
    gold = read_days(spark, result.gold_path, cols, days=result.days)
    return gold.withColumn("ds", F.col("ds").cast("date"))


def _drops(bronze: DataFrame) -> list:
    """The days that bronze holds, one date each."""
    return [row.ds for row in bronze.select("ds").distinct().orderBy("ds").collect()]


def _model(spark: SparkSession, tables_dir: str) -> TreeEnsemble:
    from paysentry.plans.scoring_jobs import stored_model

    return stored_model(spark, tables_dir)


def _day(spark: SparkSession, tables_dir: str, ds):
    if ds is not None:
        return ds
    from paysentry.plans.bronze_jobs import latest_day

    return latest_day(spark, tables_dir)


def daily_batch_scoring(
    spark: SparkSession,
    tables_dir: str,
    ds=None,
    run_ts: dt.datetime | None = None,
    lake_dir: str | None = None,
    model: TreeEnsemble | None = None,
) -> DataFrame:
    """Daily job: one drop into silver and gold, replacing that day; returns the gold rows.

    ``ds`` defaults to the latest drop present, ``run_ts`` to the job's start,
    ``model`` to the stored one.
    """
    lake = lake_dir or new_work_dir(spark, "lake")
    model = model or _model(spark, tables_dir)
    result = run_batch(spark, table_path(tables_dir, "transfers"), model, lake, _day(spark, tables_dir, ds), run_ts)
    return read_gold(spark, result)


def silver_day(spark: SparkSession, tables_dir: str, ds=None, lake_dir: str | None = None) -> DataFrame:
    """Bronze to silver for one day; returns the silver rows written."""
    day = bronze_src.as_date(_day(spark, tables_dir, ds))
    silver_path, _ = lake_paths(lake_dir or new_work_dir(spark, "lake"))
    rows = bronze_src.daily_scan(spark, table_path(tables_dir, "transfers"), day)
    write_days(build_silver(rows), silver_path)
    return read_days(spark, silver_path, SILVER_COLUMNS, days=[day]).withColumn("ds", F.col("ds").cast("date"))


def gold_from_silver(
    spark: SparkSession, tables_dir: str, ds=None, run_ts: dt.datetime | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Silver to gold for one day: every silver row scored and stamped.

    Reads the silver of ``lake_dir``; without a lake, the day's silver is built first.
    """
    day = bronze_src.as_date(_day(spark, tables_dir, ds))
    lake = lake_dir or new_work_dir(spark, "lake")
    if lake_dir is None:
        silver_day(spark, tables_dir, day, lake)
    return read_gold(spark, score_days(spark, _model(spark, tables_dir), lake, [day], run_ts))


def gold_with_probability(
    spark: SparkSession, tables_dir: str, ds=None, run_ts: dt.datetime | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Gold rows of one day keeping the unrounded probability for review."""
    lake = lake_dir or new_work_dir(spark, "lake")
    result = run_batch(
        spark,
        table_path(tables_dir, "transfers"),
        _model(spark, tables_dir),
        lake,
        _day(spark, tables_dir, ds),
        run_ts,
        keep_probability=True,
    )
    return read_gold(spark, result, keep_probability=True)


def scored_row_count(spark: SparkSession, tables_dir: str, ds=None, lake_dir: str | None = None) -> DataFrame:
    """The number of rows the daily job scores into gold for one day.

    Gold holds exactly one row per silver row, so the count is observed on the
    silver write itself; no model is needed for it.
    """
    day = bronze_src.as_date(_day(spark, tables_dir, ds))
    silver_path, _ = lake_paths(lake_dir or new_work_dir(spark, "lake"))
    rows = bronze_src.daily_scan(spark, table_path(tables_dir, "transfers"), day)
    written = Observation("silver")
    write_days(build_silver(rows), silver_path, observation=written)
    count = int(written.get.get("rows_written", 0))
    return spark.createDataFrame([(day, count)], "ds date, rows_scored bigint")


def gold_backfill(
    spark: SparkSession,
    tables_dir: str,
    run_ts: dt.datetime | None = None,
    lake_dir: str | None = None,
    model: TreeEnsemble | None = None,
) -> DataFrame:
    """Catch-up run over every drop in bronze: silver and gold for all days.

    Deduplication stays per day because ``ds`` is part of every row.
    """
    lake = lake_dir or new_work_dir(spark, "lake")
    model = model or _model(spark, tables_dir)
    result = run_batch(spark, table_path(tables_dir, "transfers"), model, lake, None, run_ts)
    gold = read_gold(spark, result)
    report_rows_per_day(gold)
    return gold


def report_rows_per_day(gold: DataFrame) -> dict:
    """Log and return the gold rows written per day (one small row per day, read from the ds column)."""
    per_day = {r["ds"]: r["rows"] for r in gold_rows_per_day(gold).collect()}
    for day in sorted(per_day):
        log.info("gold rows for %s: %d", day, per_day[day])
    return per_day


def gold_rows_per_day(gold: DataFrame) -> DataFrame:
    """Gold rows per day."""
    return gold.groupBy("ds").agg(F.count(F.lit(1)).alias("rows"))


def gold_for_reports(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Gold rows of every drop in bronze, without writing anything.

    They are read from the gold layer of ``lake_dir``, which a backfill has
    filled; without a lake, bronze is cleaned and scored within the report.
    """
    bronze = bronze_src.read_bronze(spark, table_path(tables_dir, "transfers"))
    if lake_dir is None:
        return score_silver(build_silver(bronze), _model(spark, tables_dir), dt.datetime.now(dt.timezone.utc))
    gold = read_days(spark, lake_paths(lake_dir)[1], GOLD_COLUMNS, days=_drops(bronze))
    return gold.withColumn("ds", F.col("ds").cast("date"))


def daily_alert_rate(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Scored rows and predicted fraud share per drop; reads the gold layer of ``lake_dir`` if one is given."""
    gold = gold_for_reports(spark, tables_dir, lake_dir)
    return gold.groupBy("ds").agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.count_if(F.col("prediction_isfraud") == 1).cast("bigint").alias("predicted_fraud"),
    ).withColumn("alert_rate", F.col("predicted_fraud") / F.col("scored_rows"))


def alerted_receivers(gold: DataFrame, k: int = 20) -> DataFrame:
    """Receivers collecting the most alerts: alerts, distinct senders and money, top ``k``."""
    alerts = gold.where((F.col("prediction_isfraud") == 1) & F.col("nameDest").isNotNull())
    # (receiver, sender) pairs first, then receivers: two partial-aggregated
    # steps instead of a mixed distinct aggregate that copies every row.
    per_pair = alerts.groupBy("nameDest", "nameOrig").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )
    per_receiver = per_pair.groupBy("nameDest").agg(
        F.sum("n").alias("alerts"),
        F.count("nameOrig").alias("senders"),
        F.sum("amount").alias("alerted_amount"),
    )
    top = per_receiver.orderBy(F.col("alerts").desc(), F.col("nameDest").asc()).limit(k)
    return top.select(
        F.row_number().over(profiles.rank_window("alerts", "nameDest")).cast("int").alias("rank"),
        "nameDest",
        F.col("alerts").cast("bigint").alias("alerts"),
        F.col("senders").cast("bigint").alias("senders"),
        F.col("alerted_amount").cast("double").alias("alerted_amount"),
    )


def top_alerted_receivers(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Lead list for mule-account review across all gold days; reads the gold layer of ``lake_dir`` if one is given."""
    return alerted_receivers(gold_for_reports(spark, tables_dir, lake_dir))


# Reference SQL (DuckDB dialect). Daily jobs default to the latest drop; silver
# is the whole-row distinct of the day (NaN stored as NULL) with labels dropped.
_DISTINCT_ROWS = """(
  SELECT DISTINCT step, type,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, nameOrig,
         CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
         CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, nameDest,
         CASE WHEN isnan(oldbalanceDest) THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
         CASE WHEN isnan(newbalanceDest) THEN NULL ELSE newbalanceDest END AS newbalanceDest,
         isFraud, isFlaggedFraud, ds
  FROM transfers {where}
)"""

_LATEST = "WHERE ds = (SELECT max(ds) FROM transfers)"

SILVER_DAY_SQL = (
    "SELECT step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest, "
    "newbalanceDest, ds FROM " + _DISTINCT_ROWS.format(where=_LATEST)
)

SCORED_ROW_COUNT_SQL = "SELECT ds, COUNT(*) AS rows_scored FROM " + _DISTINCT_ROWS.format(where=_LATEST) + " GROUP BY ds"

DAILY_ALERT_RATE_SQL = _scored_cte(_DISTINCT_ROWS.format(where="")) + """
SELECT ds, COUNT(*) AS scored_rows, COUNT(*) FILTER (WHERE probability > 0.5) AS predicted_fraud,
       COUNT(*) FILTER (WHERE probability > 0.5) / COUNT(*) AS alert_rate
FROM scored GROUP BY ds
"""

TOP_ALERTED_RECEIVERS_SQL = _scored_cte(_DISTINCT_ROWS.format(where="")) + """
, per_receiver AS (
  SELECT nameDest, COUNT(*) AS alerts, COUNT(DISTINCT nameOrig) AS senders, SUM(amount) AS alerted_amount
  FROM scored WHERE probability > 0.5 AND nameDest IS NOT NULL GROUP BY nameDest
)
SELECT CAST(row_number() OVER (ORDER BY alerts DESC, CAST(nameDest AS BLOB)) AS INTEGER) AS rank,
       nameDest, alerts, senders, alerted_amount
FROM per_receiver ORDER BY alerts DESC, CAST(nameDest AS BLOB) LIMIT 20
"""
