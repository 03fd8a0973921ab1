"""Jobs over the log of decision requests.

The request path validates each body against the seven-field contract,
answers non-risky kinds by rule and scores the rest with the stored model,
rounding the probability to six places before the 0.5 threshold.

Bodies are parsed on the map side; only the narrow typed result is shuffled
to collapse repeated log lines, never the bodies themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions import decisions as D
from paysentry.functions.features import with_balance_features
from paysentry.functions.request_contract import with_checked_fields
from paysentry.operators.repeats import payload_key, repeated_payloads
from paysentry.operators.trees import TreeEnsemble, with_probability
from paysentry.schema import MESSAGE_FIELDS, MODEL_FEATURES
from paysentry.session import new_work_dir, table_path
from paysentry.sources.lake import write_split

RULE_NOTE = "type is not TRANSFER or CASH_OUT; answered by the business rule without scoring"

VALIDATED_COLUMNS = ["request_id", "received_at", "valid", "bad_fields", *MESSAGE_FIELDS]


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decision-request log: request_id, received_at and the raw body."""
    return spark.read.parquet(table_path(tables_dir, "decision_requests")).select("request_id", "received_at", "body")


def validate(requests: DataFrame) -> DataFrame:
    """One row per distinct request_id with valid, bad_fields and the typed fields."""
    typed = with_checked_fields(requests.select("request_id", "received_at", "body"), "body").drop("body")
    typed = typed.withColumn("valid", F.size("bad_fields") == 0)
    # Rows sharing a request_id are copies of one log line, so after parsing
    # they are equal in every column: a whole-row hash distinct keeps one per
    # id, with map-side partial aggregation and no sort.
    return typed.select(*VALIDATED_COLUMNS).distinct()


def decide(valid_requests: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Decision per valid request: rule answer for safe kinds, rounded model answer for risky ones."""
    risky = D.is_risky("type")
    scored = with_probability(valid_requests, model)
    rounded = D.rounded_probability(F.col("probability"))
    prediction = D.rounded_prediction(rounded)
    return scored.select(
        "request_id",
        F.lit("SUCCESS").alias("status"),
        F.when(risky, D.decision_label(prediction)).otherwise(F.lit("NOT FRAUD")).alias("decision"),
        F.when(risky, rounded).otherwise(F.lit(0.0)).alias("probability"),
        F.when(risky, prediction).alias("prediction"),
        F.when(~risky, F.lit(RULE_NOTE)).alias("note"),
    )


def _validated_written(spark: SparkSession, tables_dir: str, out_dir: str | None) -> DataFrame:
    """Validate every request, write valid and rejected sides in one pass, read them back."""
    out = out_dir or new_work_dir(spark, "validated-requests")
    checked = validate(read_requests(spark, tables_dir))
    write_split(checked, out, "valid")
    # An empty log leaves no file to read a schema from.
    back = spark.read.schema(checked.schema).parquet(out)
    return back.withColumn("valid", F.col("valid").cast("boolean")).select(*VALIDATED_COLUMNS)


def validate_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid and rejected requests with their failing fields."""
    return _validated_written(spark, tables_dir, out_dir)


def decision_table(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, model: TreeEnsemble | None = None
) -> DataFrame:
    """Decisions for every valid logged request by ``model`` or the stored one; rejects are written beside them."""
    from paysentry.plans.scoring_jobs import stored_model

    validated = _validated_written(spark, tables_dir, out_dir)
    return decide(validated.where(F.col("valid")), model or stored_model(spark, tables_dir))


def request_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected requests per failing field; a request failing two fields counts under both."""
    validated = validate(read_requests(spark, tables_dir))
    return (
        validated.select("request_id", F.explode("bad_fields").alias("field"))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("rejected_requests"))
    )


def daily_decision_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: requests, rejected, answered by rule, answered by the model, fraud decisions."""
    from paysentry.plans.scoring_jobs import stored_model

    validated = validate(read_requests(spark, tables_dir))
    scored = with_probability(validated, stored_model(spark, tables_dir))
    valid, risky = F.col("valid"), D.is_risky("type")
    fraud = valid & risky & (D.rounded_probability(F.col("probability")) > F.lit(0.5))
    # The UTC calendar day, whatever the session's time zone.
    session_tz = spark.conf.get("spark.sql.session.timeZone")
    day = F.to_date(F.to_utc_timestamp(F.col("received_at"), session_tz))
    return scored.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~valid).cast("bigint").alias("rejected"),
        F.count_if(valid & ~risky).cast("bigint").alias("rule_answers"),
        F.count_if(valid & risky).cast("bigint").alias("model_answers"),
        F.count_if(fraud).cast("bigint").alias("fraud_decisions"),
    )


ANSWERS = ["rejected", "rule", "model", "all"]


def decision_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions held against confirmed outcomes, per kind of answer and for all requests.

    The latest report of a request that says fraud or not is its outcome.
    """
    from paysentry.plans.scoring_jobs import stored_model

    reports = spark.read.parquet(table_path(tables_dir, "decision_outcomes")).where(F.col("is_fraud").isin(0, 1))
    outcomes = reports.groupBy("request_id").agg(F.max(F.struct("reported_at", "is_fraud"))["is_fraud"].alias("outcome"))
    scored = with_probability(validate(read_requests(spark, tables_dir)), stored_model(spark, tables_dir))
    answer = F.when(~F.col("valid"), "rejected").when(~D.is_risky("type"), "rule").otherwise("model")
    stopped = F.col("valid") & D.is_risky("type") & (D.rounded_probability(F.col("probability")) > F.lit(0.5))
    fraud, honest = F.col("outcome") == 1, F.col("outcome") == 0
    counts = {
        "requests": F.lit(True),
        "confirmed": F.col("outcome").isNotNull(),
        "frauds": fraud,
        "caught": fraud & F.col("stopped"),
        "false_alarms": honest & F.col("stopped"),
    }
    judged = scored.select("request_id", answer.alias("answer"), stopped.alias("stopped")).join(outcomes, "request_id", "left")
    per_answer = judged.groupBy("answer").agg(*[F.count_if(which).alias(name) for name, which in counts.items()])
    with_all = per_answer.withColumn("answer", F.explode(F.array("answer", F.lit("all"))))
    every = spark.createDataFrame([(name,) for name in ANSWERS], "answer string").join(with_all, "answer", "left")
    totals = every.groupBy("answer").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts])
    missed = F.col("frauds") - F.col("caught")
    f2 = F.try_divide(5 * F.col("caught"), 5 * F.col("caught") + 4 * missed + F.col("false_alarms"))
    return totals.withColumns(
        {
            "recall": F.coalesce(F.try_divide("caught", "frauds"), F.lit(0.0)),
            "f2": F.coalesce(f2, F.lit(0.0)),
        }
    )


def labelled_requests(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Training rows from valid ``requests`` whose transfer was reported as fraud or not.

    Requests with the same body are retries about one transfer, so a report on
    any of them counts for all. The latest report gives the label, and fraud
    wins between equally late ones. Returns the transfer's smallest request_id,
    the model's features, isFraud and labelled_at. Transfers with a NaN amount
    or balance are left out, as in training on bronze rows.
    """
    inputs = [name for name in MESSAGE_FIELDS if name != "type"]
    keyed = requests.select("request_id", "body", *payload_key(F.col("body")))
    checked = with_checked_fields(keyed, "body").withColumn("valid", F.size("bad_fields") == 0)
    # NaN is greater than any number, so it wins if present.
    usable = ~F.isnan(F.greatest(*[name for name in inputs if name != "step"]))
    latest = (
        reports.where(F.col("is_fraud").isin(0, 1))
        .groupBy("request_id")
        .agg(F.max(F.struct("reported_at", "is_fraud")).alias("report"))
    )
    transfers = (
        checked.select("request_id", "_digest", "_bytes", "valid", *inputs)
        .join(latest, "request_id", "left")
        .groupBy("_digest", "_bytes")
        # Equal bodies have equal fields. Filters come after the grouping, so that they read
        # the parsed fields and do not parse the bodies again.
        .agg(
            F.min("request_id").alias("request_id"),
            F.max("report").alias("report"),
            *[F.any_value(name).alias(name) for name in ["valid", *inputs]],
        )
        .where(F.col("valid") & usable & F.col("report").isNotNull())
    )
    return with_balance_features(transfers).select(
        "request_id",
        *MODEL_FEATURES,
        F.col("report.is_fraud").cast("int").alias("isFraud"),
        F.col("report.reported_at").alias("labelled_at"),
    )


def feedback_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decided requests with a confirmed outcome as labelled rows for the next training."""
    return labelled_requests(read_requests(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "decision_outcomes")))


def request_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical bodies sent under two or more request ids, with their id and time range."""
    requests = read_requests(spark, tables_dir).where(F.col("body").isNotNull())
    groups = repeated_payloads(requests, "body", ["request_id"], "received_at")
    return groups.select(
        "body",
        F.col("copies").alias("requests"),
        F.col("first_id.request_id").alias("first_request_id"),
        F.col("last_id.request_id").alias("last_request_id"),
        F.col("first_time").alias("first_received_at"),
        F.col("last_time").alias("last_received_at"),
    )


# Reference SQL (DuckDB dialect): retries grouped by the exact body text.
REQUEST_RETRIES_SQL = """
WITH ids AS (SELECT DISTINCT request_id, received_at, body FROM decision_requests WHERE body IS NOT NULL)
SELECT body, COUNT(DISTINCT request_id) AS requests, MIN(request_id) AS first_request_id,
       MAX(request_id) AS last_request_id, MIN(received_at) AS first_received_at, MAX(received_at) AS last_received_at
FROM ids GROUP BY body HAVING COUNT(DISTINCT request_id) >= 2
"""
