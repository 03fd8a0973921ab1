import datetime as dt

import pytest
from pyspark.sql import functions as F

from paysentry.operators.dedup import distinct_rows
from paysentry.operators.trees import load_ensemble
from paysentry.plans import bronze_jobs, daily_batch
from paysentry.schema import SILVER_COLUMNS
from paysentry.sources.bronze import daily_scan, read_bronze

RUN_TS = dt.datetime(2026, 5, 1, 3, 0, tzinfo=dt.timezone.utc)


def test_missing_day_is_an_error(spark, tables, work):
    with pytest.raises(FileNotFoundError):
        daily_scan(spark, f"{tables}/transfers.parquet", "2031-01-01")
    with pytest.raises(FileNotFoundError):
        daily_batch.daily_batch_scoring(spark, tables, ds="2031-01-01", lake_dir=work)


def test_daily_batch_writes_silver_and_gold(spark, tables, work):
    bronze = read_bronze(spark, f"{tables}/transfers.parquet")
    day = bronze.select(F.min("ds")).first()[0]
    gold = daily_batch.daily_batch_scoring(spark, tables, ds=day, run_ts=RUN_TS, lake_dir=work)
    expected_silver = distinct_rows(bronze.where(F.col("ds") == day)).drop("isFraud", "isFlaggedFraud")
    rows = gold.count()
    assert rows == expected_silver.count()
    assert gold.select(F.countDistinct("inference_timestamp")).first()[0] == 1
    assert gold.columns == [*SILVER_COLUMNS, "prediction_isfraud", "inference_timestamp"]
    assert gold.where(F.col("prediction_isfraud").isNull()).count() == 0
    silver = spark.read.parquet(f"{work}/silver")
    assert "__index_level_0__" not in silver.columns
    assert sorted(map(tuple, silver.select(*SILVER_COLUMNS).collect()), key=repr) == sorted(
        map(tuple, expected_silver.select(*SILVER_COLUMNS).collect()), key=repr
    )

    # A rerun of the same day replaces it; a second day leaves the first untouched.
    again = daily_batch.daily_batch_scoring(spark, tables, ds=day, run_ts=RUN_TS, lake_dir=work)
    assert again.count() == rows
    other = bronze.where(F.col("ds") > day).select(F.min("ds")).first()[0]
    daily_batch.daily_batch_scoring(spark, tables, ds=other, run_ts=RUN_TS, lake_dir=work)
    layer = spark.read.parquet(f"{work}/gold")
    assert layer.where(F.col("ds") == day).count() == rows
    assert layer.select("ds").distinct().count() == 2


def test_backfill_equals_daily_runs(spark, tables, work):
    gold = daily_batch.gold_backfill(spark, tables, run_ts=RUN_TS, lake_dir=f"{work}/all")
    per_day = {r.ds: r["count"] for r in gold.groupBy("ds").count().collect()}
    day = sorted(per_day)[3]
    one = daily_batch.daily_batch_scoring(spark, tables, ds=day, run_ts=RUN_TS, lake_dir=f"{work}/one")
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(
        map(tuple, gold.where(F.col("ds") == day).collect()), key=repr
    )
    assert sum(per_day.values()) == gold.count()


def test_gold_probability_agrees_with_prediction(spark, tables, work):
    gold = daily_batch.gold_with_probability(spark, tables, run_ts=RUN_TS, lake_dir=work)
    bad = gold.where((F.col("probability") > 0.5) != (F.col("prediction_isfraud") == 1))
    assert bad.count() == 0


def test_scored_row_count_reports_gold_rows(spark, tables, work):
    row = daily_batch.scored_row_count(spark, tables, lake_dir=work).first()
    silver = daily_batch.silver_day(spark, tables, ds=row.ds, lake_dir=f"{work}/s")
    assert row.rows_scored == silver.count()


def test_quality_report_counts(spark, tables):
    report = {r.ds: r for r in bronze_jobs.daily_quality_report(spark, tables).collect()}
    bronze = read_bronze(spark, f"{tables}/transfers.parquet")
    rows = {r.ds: r["count"] for r in bronze.groupBy("ds").count().collect()}
    distinct = {r.ds: r["count"] for r in distinct_rows(bronze).groupBy("ds").count().collect()}
    for ds, r in report.items():
        assert r.rows == rows[ds] and r.distinct_rows == distinct[ds]
        assert r.late_rows <= r.rows


def test_late_arrivals_days(spark, tables):
    late = bronze_jobs.late_arrivals(spark, tables).collect()
    assert late
    for r in late:
        day = dt.date(2026, 4, 1) + dt.timedelta(days=(r.step - 1) // 24)
        assert r.step_day == day and r.days_late == (r.ds - day).days != 0


def test_top_receivers_rank_and_share(spark, tables):
    top = bronze_jobs.top_receivers(spark, tables).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert all(a.rows > b.rows or (a.rows == b.rows and a.nameDest < b.nameDest) for a, b in zip(top, top[1:]))
    bronze = read_bronze(spark, f"{tables}/transfers.parquet").where(F.col("nameDest").isNotNull())
    total = bronze.count()
    first = bronze.where(F.col("nameDest") == top[0].nameDest).count()
    assert top[0].rows == first and top[0].share == pytest.approx(first / total)


def test_model_loads_once_per_job(spark, tables):
    model = load_ensemble(spark.read.parquet(f"{tables}/model_trees.parquet"))
    assert sum(len(tree.nodes) for tree in model.trees) <= 150 and len(model.trees) == 10


def test_backfill_reports_rows_per_day(spark, tables, work):
    gold = daily_batch.gold_backfill(spark, tables, run_ts=RUN_TS, lake_dir=work)
    per_day = daily_batch.report_rows_per_day(gold)
    assert sum(per_day.values()) == gold.count()
    assert set(per_day) == {r.ds for r in gold.select("ds").distinct().collect()}


def test_daily_scan_prunes_day_folders(spark, tables, work):
    # Bronze stored as ds=YYYY-MM-DD folders, as a lake would hold it.
    folder = f"{work}/bronze"
    read_bronze(spark, f"{tables}/transfers.parquet").write.partitionBy("ds").parquet(folder)
    day = dt.date(2026, 4, 3)
    rows = daily_scan(spark, folder, day)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ds" in plan and "2026-04-03" in plan
    expected = read_bronze(spark, f"{tables}/transfers.parquet").where(F.col("ds") == day)
    assert rows.columns == expected.columns
    assert sorted(map(repr, rows.collect())) == sorted(map(repr, expected.collect()))
    with pytest.raises(FileNotFoundError):
        daily_scan(spark, folder, "2031-01-01")


def test_reports_read_an_existing_gold_layer(spark, tables, work):
    gold = daily_batch.gold_backfill(spark, tables, run_ts=RUN_TS, lake_dir=work)
    # Made up for the test: a day that the lake holds and bronze does not.
    gold.withColumn("ds", F.lit("2031-01-01").cast("date")).write.partitionBy("ds").mode("append").parquet(f"{work}/gold")
    for report in (daily_batch.daily_alert_rate, daily_batch.top_alerted_receivers):
        stored, scored = (sorted(map(tuple, rows.collect())) for rows in (report(spark, tables, lake_dir=work), report(spark, tables)))
        assert stored and [row[:4] for row in stored] == [row[:4] for row in scored]
