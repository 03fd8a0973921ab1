"""Command line: run a job over a folder of tables and write its result as Parquet.

    python -m paysentry daily-batch --tables DIR --lake DIR [--ds 2026-04-30] [--registry DIR]
    python -m paysentry backfill    --tables DIR --lake DIR [--registry DIR]
    python -m paysentry decisions   --tables DIR --out DIR [--registry DIR]
    python -m paysentry train       --tables DIR --registry DIR --out DIR
    python -m paysentry job NAME    --tables DIR --out DIR
    python -m paysentry serve-alerts --registry DIR --topic NAME --kafka kafka.bootstrap.servers=HOST:PORT
                                     --jdbc-url URL --checkpoint DIR [--quarantine DIR]

With --registry, jobs score with the model that the registry serves, otherwise
with the stored one. serve-alerts runs until it is stopped, and takes the
database password from the environment variable JDBC_PASSWORD.

Submit it with spark-submit on a cluster; the session's settings
(spark.checkpoint.dir in particular) come from the submit configuration.
"""

from __future__ import annotations

import argparse
import importlib
import os
import sys

from paysentry.session import build_session

# Jobs runnable by name: module in paysentry.plans and function.
JOBS = {
    "quality-report": ("bronze_jobs", "daily_quality_report"),
    "validate-transfers": ("bronze_jobs", "validate_transfers"),
    "fraud-decisions": ("scoring_jobs", "fraud_decisions_batch"),
    "model-check": ("scoring_jobs", "model_integrity_check"),
    "daily-model-metrics": ("metric_jobs", "daily_model_metrics"),
    "threshold-curves": ("metric_jobs", "threshold_curves"),
    "validate-requests": ("request_jobs", "validate_requests"),
    "request-retries": ("request_jobs", "request_retries"),
    "stream-alerts": ("stream_jobs", "stream_alerts"),
    "receiver-fan-in": ("risk_signals", "receiver_fan_in_job"),
    "mule-chains": ("risk_signals", "mule_chains_job"),
    "account-history": ("account_jobs", "account_history_features"),
    "account-rings": ("account_jobs", "account_rings"),
    "money-trails": ("account_jobs", "money_trails"),
    "alert-explanations": ("model_insight", "alert_explanations"),
    "input-skew": ("model_insight", "input_skew"),
    "topic-to-bronze": ("stream_jobs", "topic_to_bronze"),
}


def _run(name: str, spark, tables: str, **kwargs):
    module, func = JOBS[name]
    return getattr(importlib.import_module(f"paysentry.plans.{module}"), func)(spark, tables, **kwargs)


def _setting(text: str) -> tuple[str, str]:
    key, found, value = text.partition("=")
    if not found:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _serve_alerts(spark, args) -> None:
    from paysentry.plans import serving_jobs, stream_jobs
    from paysentry.sources.jdbc import JdbcTable

    properties = dict(args.jdbc)
    if password := os.environ.get("JDBC_PASSWORD"):
        properties["password"] = password
    table = JdbcTable(args.jdbc_url, args.table, properties)
    model = serving_jobs.serving_model(spark, args.registry)
    stream_jobs.serve_alerts(
        spark, model, args.topic, dict(args.kafka), table, args.checkpoint, args.quarantine
    ).awaitTermination()


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="paysentry")
    sub = parser.add_subparsers(dest="command", required=True)
    for cmd in ("daily-batch", "backfill"):
        p = sub.add_parser(cmd)
        p.add_argument("--tables", required=True)
        p.add_argument("--lake", required=True)
        p.add_argument("--registry")
        if cmd == "daily-batch":
            p.add_argument("--ds")
    p = sub.add_parser("serve-alerts")
    for name in ("registry", "topic", "jdbc-url", "checkpoint"):
        p.add_argument(f"--{name}", required=True)
    p.add_argument("--kafka", type=_setting, action="append", required=True, metavar="KEY=VALUE")
    p.add_argument("--jdbc", type=_setting, action="append", default=[], metavar="KEY=VALUE")
    p.add_argument("--table", default="fraud_alerts")
    p.add_argument("--quarantine")
    p = sub.add_parser("decisions")
    p.add_argument("--registry")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("train")
    p.add_argument("--tables", required=True)
    p.add_argument("--registry", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("job")
    p.add_argument("name", choices=sorted(JOBS))
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    from paysentry.plans import daily_batch, request_jobs, serving_jobs, training_jobs

    if args.command == "serve-alerts":
        _serve_alerts(spark, args)
        return 0
    scores = args.command in ("daily-batch", "backfill", "decisions")
    model = serving_jobs.serving_model(spark, args.registry) if scores and args.registry else None
    if args.command == "daily-batch":
        gold = daily_batch.daily_batch_scoring(spark, args.tables, ds=args.ds, lake_dir=args.lake, model=model)
        print(f"gold rows: {gold.count()}")
    elif args.command == "backfill":
        gold = daily_batch.gold_backfill(spark, args.tables, lake_dir=args.lake, model=model)
        gold.groupBy("ds").count().orderBy("ds").show(400)
    elif args.command == "decisions":
        request_jobs.decision_table(spark, args.tables, out_dir=f"{args.out}/validated", model=model).write.mode(
            "overwrite"
        ).parquet(f"{args.out}/decisions")
    elif args.command == "train":
        metrics = training_jobs.train_and_evaluate(spark, args.tables, registry_root=args.registry)
        metrics.write.mode("overwrite").parquet(args.out)
        metrics.show(truncate=False)
    else:
        _run(args.name, spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
