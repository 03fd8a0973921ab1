import uuid

from pyspark.sql import functions as F

from paysentry.plans import stream_jobs


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_quarantine_reasons(spark, tables, work):
    q = stream_jobs.stream_quarantine(spark, tables, work_dir=work)
    decoded = stream_jobs.decode_topic_records(spark, tables)
    records = stream_jobs.topic_records(spark, tables)
    empty = records.where(F.col("value").isNull() | (F.length("value") == 0)).count()
    assert q.where(F.col("reason") == "empty").count() == empty
    assert q.where(F.col("reason") != "empty").count() == decoded.where("corrupt").count()
    assert q.select("partition", "offset").distinct().count() == q.count()


def test_hourly_counts_cover_every_record(spark, tables, work):
    hourly = stream_jobs.stream_hourly_alert_counts(spark, tables, work_dir=work)
    assert hourly.agg(F.sum("records")).first()[0] == stream_jobs.topic_records(spark, tables).count()
    assert hourly.where(F.minute("hour_start") != 0).count() == 0


def test_quarantine_needs_no_model(spark, data_root, work):
    import os

    odd = os.path.join(data_root, "odd")
    q = stream_jobs.stream_quarantine(spark, odd, work_dir=work)
    assert q.count() > 0
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {"empty", "not_object", "bad_field"}


def test_bronze_survives_a_message_round_trip(spark, tables):
    from paysentry.plans.bronze_jobs import bronze
    from paysentry.schema import MESSAGE_FIELDS

    back = stream_jobs.json_roundtrip(spark, tables)
    assert back.where("corrupt").count() == 0
    columns = [*MESSAGE_FIELDS, "ds"]
    assert sorted(map(repr, back.select(columns).collect())) == sorted(map(repr, bronze(spark, tables).select(columns).collect()))
