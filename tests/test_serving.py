import duckdb

from paysentry.plans import daily_batch, request_jobs


def test_gold_from_silver_scores_the_silver_it_finds(spark, tables, tmp_path):
    lake = str(tmp_path / "lake")
    silver = daily_batch.silver_day(spark, tables, lake_dir=lake)
    day = silver.first().ds
    silver_rows = silver.count()
    # Half of the day's silver is kept, so gold built from bronze again would be larger.
    half = spark.createDataFrame(silver.limit(silver_rows // 2).collect(), silver.schema)
    daily_batch.write_days(half, f"{lake}/silver")
    assert daily_batch.gold_from_silver(spark, tables, day, lake_dir=lake).count() == silver_rows // 2
    assert daily_batch.gold_from_silver(spark, tables, day).count() == silver_rows


def test_decision_quality_adds_up(spark, tables):
    rows = {r.answer: r for r in request_jobs.decision_quality(spark, tables).collect()}
    assert set(rows) == {"rejected", "rule", "model", "all"}
    decisions = request_jobs.decision_table(spark, tables).select("request_id", "decision").toPandas()
    outcomes = duckdb.sql(
        f"SELECT request_id, arg_max(is_fraud, reported_at) AS outcome FROM '{tables}/decision_outcomes.parquet' "
        "WHERE is_fraud IN (0, 1) GROUP BY request_id"
    ).df()
    judged = decisions.merge(outcomes, on="request_id")
    caught = int(((judged.decision == "FRAUD") & (judged.outcome == 1)).sum())
    alarms = int(((judged.decision == "FRAUD") & (judged.outcome == 0)).sum())
    total = rows["all"]
    assert (total.caught, total.false_alarms) == (caught, alarms) and total.frauds > 0
    for count in ("requests", "confirmed", "frauds", "caught", "false_alarms"):
        assert total[count] == sum(rows[answer][count] for answer in ("rejected", "rule", "model"))
    assert total.recall == caught / total.frauds
