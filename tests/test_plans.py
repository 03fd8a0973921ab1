"""Physical-plan properties the jobs rely on at scale."""

import datetime as dt

from paysentry.plans import bronze_jobs, request_jobs, scoring_jobs
from paysentry.plans.daily_batch import score_silver
from paysentry.sources.bronze import daily_scan


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_scoring_is_native_and_shuffle_free(spark, tables):
    plan = executed(scoring_jobs.score_probability(spark, tables))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "*(" in plan  # whole-stage code generation


def test_gold_from_silver_has_no_exchange(spark, tables):
    model = scoring_jobs.stored_model(spark, tables)
    silver = spark.read.parquet(f"{tables}/transfers.parquet").drop("isFraud", "isFlaggedFraud")
    plan = executed(score_silver(silver, model, dt.datetime(2026, 5, 1)))
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_day_filter_reaches_the_scan(spark, tables):
    plan = executed(daily_scan(spark, f"{tables}/transfers.parquet", "2026-04-02"))
    assert "PushedFilters: [IsNotNull(ds), EqualTo(ds,2026-04-02)]" in plan


def test_counts_aggregate_before_the_shuffle(spark, tables):
    plan = executed(bronze_jobs.top_receivers(spark, tables))
    assert "partial_count" in plan
    assert "TakeOrderedAndProject" in plan
    # Only the receiver column is read.
    assert "ReadSchema: struct<nameDest:string>" in plan


def test_request_body_parsed_once(spark, tables):
    validated = request_jobs.validate(request_jobs.read_requests(spark, tables))
    assert optimized(validated).count("from_json") == 1
    assert "SortAggregate" not in executed(validated)


def test_silver_distinct_combines_copies_before_the_shuffle(spark, tables):
    from paysentry.plans.daily_batch import build_silver
    from paysentry.sources.lake import cluster_by_day

    silver = build_silver(bronze_jobs.bronze(spark, tables))
    plan = executed(silver)
    assert plan.count("Exchange") == 1 and "hashpartitioning" in plan
    # The partial aggregate sits below the exchange.
    assert plan.index("Exchange") < plan.rindex("HashAggregate")
    clustered = executed(cluster_by_day(silver))
    assert "rangepartitioning(ds" in clustered and clustered.count("Exchange") == 2


def test_no_pairwise_joins(spark, tables):
    from paysentry.plans import metric_jobs, risk_signals, stream_jobs

    jobs = [
        bronze_jobs.daily_quality_report,
        bronze_jobs.label_conflicts,
        bronze_jobs.top_receivers,
        scoring_jobs.alert_threshold_for_budget,
        metric_jobs.average_precision,
        metric_jobs.daily_model_metrics,
        metric_jobs.score_drift_job,
        request_jobs.request_retries,
        stream_jobs.message_redeliveries,
        risk_signals.receiver_fan_in_job,
        risk_signals.mule_chains_job,
    ]
    for job in jobs:
        plan = executed(job(spark, tables))
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, job.__name__
