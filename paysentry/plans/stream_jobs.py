"""Jobs over the transfer topic: decoding, publishing, and the streaming service.

Streaming jobs read the recorded topic as a stream from its first record: the
records are landed into a topic folder (the offline stand-in for a Kafka
source, same columns) and processed with ``availableNow`` until caught up.
Every streaming run keeps its progress in a checkpoint under the session's
checkpoint root.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysentry.functions.messages import encode, with_decoded
from paysentry.operators.repeats import repeated_payloads
from paysentry.operators.trees import TreeEnsemble
from paysentry.plans.bronze_jobs import bronze, latest_day
from paysentry.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, MESSAGE_FIELDS
from paysentry.session import new_work_dir, table_path
from paysentry.sources import bronze as bronze_src
from paysentry.sources import topic as topic_src
from paysentry.sources.jdbc import JdbcTable, embedded_table
from paysentry.streaming import account_stream as H
from paysentry.streaming import alerts as S
from paysentry.streaming.landing import start_landing

DEFAULT_TOPIC = "transfers-live"


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded topic, one row per record in Kafka's layout."""
    return spark.read.parquet(table_path(tables_dir, "transfer_messages"))


def _model(spark: SparkSession, tables_dir: str) -> TreeEnsemble:
    from paysentry.plans.scoring_jobs import stored_model

    return stored_model(spark, tables_dir)


def _topic_files(tables_dir: str) -> str:
    """The recorded topic as a pattern, which a file stream accepts for a single file and for a folder."""
    path = table_path(tables_dir, "transfer_messages")
    return f"{path[:-1]}[{path[-1]}]"


def _landed_topic(spark: SparkSession, tables_dir: str, work: str, files: int) -> str:
    """A copy of the topic in at least ``files`` files, and as many as the topic is read in."""
    records = topic_records(spark, tables_dir)
    topic_src.land_records(records, f"{work}/topic", max(files, records.rdd.getNumPartitions()))
    return f"{work}/topic"


# -- batch jobs over messages ------------------------------------------------


def decode_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven fields of every record with the stream's schema, corrupt payloads marked."""
    decoded = with_decoded(topic_records(spark, tables_dir))
    return decoded.select("partition", "offset", *MESSAGE_FIELDS, "corrupt")


def split_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored records routed to an alert or a legitimate side."""
    scored = S.score_records(topic_records(spark, tables_dir), _model(spark, tables_dir))
    return S.split_sides(scored).select(*S.SCORE_COLUMNS, "side")


def message_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads stored in two or more records, with how many and when."""
    records = topic_records(spark, tables_dir).where(F.col("value").isNotNull() & (F.length("value") > 0))
    # A record (topic, partition, offset) is stored once, so ids need no de-duplication.
    groups = repeated_payloads(records, "value", ["topic", "partition", "offset"], "timestamp", ids_unique=True)
    return groups.select(
        F.col("value").cast("string").alias("payload"),
        F.col("copies").alias("records"),
        F.col("first_time").alias("first_timestamp"),
        F.col("last_time").alias("last_timestamp"),
    )


def publish_day_to_topic(
    spark: SparkSession,
    tables_dir: str,
    ds=None,
    topic: str = DEFAULT_TOPIC,
    kafka: dict | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Producer job: one unkeyed JSON message per row of one drop.

    Sends to Kafka when settings are given, else to a topic folder; returns
    the messages as written.
    """
    day = ds if ds is not None else latest_day(spark, tables_dir)
    rows = bronze_src.daily_scan(spark, table_path(tables_dir, "transfers"), day)
    messages = topic_src.as_messages(rows, topic)
    if kafka:
        topic_src.publish(messages, topic, kafka=kafka)
        return messages
    out = folder or f"{new_work_dir(spark, 'topic-out')}/{topic}"
    topic_src.publish(messages, topic, folder=out)
    return spark.read.parquet(out).select("key", "value", "topic")


def json_roundtrip(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every bronze row encoded as a message and decoded with the stream schema."""
    rows = bronze(spark, tables_dir)
    messages = rows.select(encode(rows, topic_src.MESSAGE_COLUMNS).alias("value"), "ds")
    decoded = with_decoded(messages)
    return decoded.select(*MESSAGE_FIELDS, "ds", "corrupt")


def alerts_sql_append(spark: SparkSession, tables_dir: str, table: JdbcTable | None = None) -> DataFrame:
    """Append the alert rows of scored bronze transfers to the SQL alerts table, keeping earlier rows."""
    from paysentry.plans.scoring_jobs import alert_flag

    table = table or embedded_table(f"alerts_{uuid.uuid4().hex[:12]}")
    flagged = alert_flag(spark, tables_dir)
    # Rows that come from no topic have no place in one.
    absent = {name: F.lit(None).cast(kind) for name, kind in (("partition", "int"), ("offset", "bigint"))}
    source = [F.lit(None).cast("bigint").alias(name) for name in ("query_id", "batch_id")]
    table.append(S.alert_rows(flagged.withColumns(absent), source))
    return table.read(spark, split_by="step").select(*S.ALERT_COLUMNS)


# -- streaming jobs ----------------------------------------------------------


def serve_alerts(
    spark: SparkSession,
    model: TreeEnsemble,
    topic: str,
    kafka: dict,
    table: JdbcTable,
    checkpoint: str,
    quarantine_dir: str | None = None,
) -> StreamingQuery:
    """Start the live service, from a Kafka topic to the SQL alerts table; it runs until the query is stopped."""
    records = topic_src.read_records_stream(spark, topic=topic, kafka=kafka)
    writer = S.AlertBatchWriter(table, quarantine_dir=quarantine_dir)
    return S.start_alert_stream(records, model, writer, checkpoint)


def stream_scores(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, model: TreeEnsemble | None = None
) -> DataFrame:
    """Every topic record scored as it arrives; the file sink's log makes the output exactly-once."""
    work = work_dir or new_work_dir(spark, "stream-scores")
    records = topic_src.read_records_stream(spark, folder=_topic_files(tables_dir))
    scored = S.score_records(records, model or _model(spark, tables_dir)).select(*S.SCORE_COLUMNS)
    query = (
        scored.writeStream.format("parquet")
        .option("path", f"{work}/scores")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{work}/scores").select(*S.SCORE_COLUMNS)


def _run_alert_service(
    spark: SparkSession,
    tables_dir: str,
    work: str,
    table: JdbcTable,
    files: int = 1,
    stop_after_batches: int | None = None,
) -> None:
    folder = _landed_topic(spark, tables_dir, work, files) if files > 1 else _topic_files(tables_dir)
    model = _model(spark, tables_dir)
    writer = S.AlertBatchWriter(table, quarantine_dir=f"{work}/quarantine", alerts_dir=f"{work}/alerts")
    checkpoint = f"{work}/checkpoint"
    per_trigger = 1 if files > 1 else None
    if stop_after_batches:
        # First run: stop cleanly once some micro-batches have committed.
        records = topic_src.read_records_stream(spark, folder=folder, max_files_per_trigger=per_trigger)
        query = S.start_alert_stream(records, model, writer, checkpoint, {"processingTime": "0 seconds"})
        while query.isActive:
            done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
            if len(done) >= stop_after_batches:
                break
            time.sleep(0.2)
        query.stop()
        if query.exception() is not None:
            raise RuntimeError(f"alert stream failed before the restart: {query.exception()}")
    records = topic_src.read_records_stream(spark, folder=folder, max_files_per_trigger=per_trigger)
    query = S.start_alert_stream(records, model, writer, checkpoint, {"availableNow": True})
    query.awaitTermination()


def stream_alerts(spark: SparkSession, tables_dir: str, table: JdbcTable | None = None, work_dir: str | None = None) -> DataFrame:
    """The streaming service; returns the final content of the SQL alerts table."""
    work = work_dir or new_work_dir(spark, "stream-alerts")
    table = table or embedded_table(f"alerts_{uuid.uuid4().hex[:12]}")
    _run_alert_service(spark, tables_dir, work, table)
    return table.read(spark, split_by="topic_offset").select(*S.ALERT_COLUMNS)


def stream_checkpoint_resume(
    spark: SparkSession, tables_dir: str, table: JdbcTable | None = None, work_dir: str | None = None, files: int = 4
) -> DataFrame:
    """Stop the service after a micro-batch, restart it from the checkpoint, return the alerts table."""
    work = work_dir or new_work_dir(spark, "stream-resume")
    table = table or embedded_table(f"alerts_{uuid.uuid4().hex[:12]}")
    _run_alert_service(spark, tables_dir, work, table, files=files, stop_after_batches=1)
    return table.read(spark, split_by="topic_offset").select(*S.ALERT_COLUMNS)


def stream_quarantine(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Side output of the stream: raw payloads that could not be decoded cleanly, with a reason.

    Runs as its own streaming query (no model is needed to decide what is
    undecodable) into a file sink, whose log keeps the output exactly-once.
    The alert service writes the same rows beside its alerts.
    """
    work = work_dir or new_work_dir(spark, "stream-quarantine")
    records = topic_src.read_records_stream(spark, folder=_topic_files(tables_dir))
    quarantined = S.quarantined(records)
    query = (
        quarantined.writeStream.format("parquet")
        .option("path", f"{work}/quarantine")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{work}/quarantine").select(*S.QUARANTINE_COLUMNS)


def topic_to_bronze(spark: SparkSession, tables_dir: str, work_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Land the topic as daily bronze drops, each transfer once, and return them.

    Records that hold no transfer go to ``quarantine`` beside ``bronze`` in the
    work folder. A second run with the same folder lands only what is new.
    """
    work = work_dir or new_work_dir(spark, "topic-to-bronze")
    records = topic_src.read_records_stream(spark, folder=_topic_files(tables_dir), max_files_per_trigger=files_per_batch)
    start_landing(records, f"{work}/bronze", f"{work}/quarantine", f"{work}/checkpoint", {"availableNow": True}).awaitTermination()
    return spark.read.schema(BRONZE_SCHEMA).parquet(f"{work}/bronze").select(*BRONZE_COLUMNS)


def stream_account_history(
    spark: SparkSession,
    tables_dir: str,
    table: JdbcTable | None = None,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Every transfer of the topic, scored, with what both of its accounts did in the 24 hours before.

    One streaming query lands the scored transfers and another stores the alerts
    with both account names in the SQL table. Histories are taken over all that
    has landed, so a late record also counts for transfers that came in before it.
    """
    work = work_dir or new_work_dir(spark, "stream-history")
    table = table or embedded_table(f"alerts_{uuid.uuid4().hex[:12]}")
    records = topic_src.read_records_stream(spark, folder=_topic_files(tables_dir), max_files_per_trigger=files_per_batch)
    scored = H.scored_transfers(records, _model(spark, tables_dir))
    for query in (H.start_transfers(scored, f"{work}/transfers", f"{work}/checkpoint/transfers"), H.start_alerts(scored, table, f"{work}/checkpoint/alerts")):
        query.awaitTermination()
    return H.with_history(spark.read.parquet(f"{work}/transfers"))


def stream_hourly_alert_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Records and alerts per hour of message time, kept as a complete, rewritten result table."""
    work = work_dir or new_work_dir(spark, "stream-hourly")
    records = topic_src.read_records_stream(spark, folder=_topic_files(tables_dir))
    counts = S.hourly_alert_counts(S.score_records(records, _model(spark, tables_dir)))
    out = f"{work}/hourly"

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out).select("hour_start", "records", "alerts")



# Reference SQL (DuckDB dialect): redeliveries grouped by the exact payload bytes.
MESSAGE_REDELIVERIES_SQL = """
SELECT decode(value) AS payload, COUNT(*) AS records, MIN(timestamp) AS first_timestamp, MAX(timestamp) AS last_timestamp
FROM transfer_messages WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value HAVING COUNT(*) >= 2
"""
