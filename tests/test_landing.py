"""The topic landed as bronze drops, against a plain-Python decoder."""

import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from paysentry.plans import stream_jobs
from paysentry.schema import BRONZE_COLUMNS, TOPIC_RECORD_SCHEMA, TRANSFER_SCHEMA
from paysentry.sources.bronze import daily_scan


def decoded_by_hand(value):
    """The eleven fields of a payload in bronze order, or None if it cannot land."""
    try:
        obj = json.loads(bytes(value).decode("utf-8", errors="replace")) if value else None
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    row = []
    for field in TRANSFER_SCHEMA.fields:
        kind, v = field.dataType.typeName(), obj.get(field.name)
        number = isinstance(v, (int, float)) and not isinstance(v, bool)
        if v is None:
            row.append(None)
        elif kind == "integer" and isinstance(v, int) and number and -(2**31) <= v < 2**31:
            row.append(v)
        elif kind == "double" and number:
            row.append(float(v))
        elif kind == "string" and (isinstance(v, str) or number):
            row.append(v if isinstance(v, str) else json.dumps(v))
        else:
            return None
    return row


def comparable(rows):
    return sorted((tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row) for row in rows), key=repr)


def landed_by_hand(records):
    contents = {(r.timestamp.date(), bytes(r.value)) for r in records if r.value}
    rows = ((ds, decoded_by_hand(value)) for ds, value in contents)
    return comparable([*row, ds] for ds, row in rows if row is not None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landed_rows_match_python(spark, data_root, work, folder):
    tables = os.path.join(data_root, folder)
    records = stream_jobs.topic_records(spark, tables).collect()
    landed = stream_jobs.topic_to_bronze(spark, tables, work)
    assert landed.columns == BRONZE_COLUMNS
    assert comparable(landed.collect()) == landed_by_hand(records)
    left_out = spark.read.parquet(f"{work}/quarantine")
    assert left_out.count() == sum(decoded_by_hand(r.value) is None for r in records)
    # A restart from the checkpoint adds nothing.
    assert stream_jobs.topic_to_bronze(spark, tables, work).count() == landed.count()


def test_batches_restarts_and_late_records_change_nothing(spark, tables, work):
    """Made-up redeliveries: in the same batch, in a later one, after a restart, and on the next day."""
    day = dt.datetime(2026, 4, 3, 23, 0)
    payloads = [b'{"step": 1, "nameOrig": "C1"}', b'{"nameOrig": "C1", "step": 1}', b"{}", b"[1]", None, b'{"isFraud": "1"}']

    def write(number, *rows):
        topic = [(None, payloads[p], "t", 0, 10 * number + i, day + dt.timedelta(hours=h), 0) for i, (p, h) in enumerate(rows)]
        spark.createDataFrame(topic, TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/transfer_messages.parquet")

    write(1, (0, 0), (0, 0), (1, 0), (3, 0), (4, 0))
    write(2, (0, 0), (2, 0), (5, 0))
    assert stream_jobs.topic_to_bronze(spark, work, f"{work}/out", files_per_batch=1).count() == 3
    write(3, (0, 0), (0, 2), (2, -30), (1, 0), (3, 0))
    landed = stream_jobs.topic_to_bronze(spark, work, f"{work}/out", files_per_batch=1)
    at_once = stream_jobs.topic_to_bronze(spark, work, f"{work}/once")
    assert comparable(landed.collect()) == comparable(at_once.collect())
    assert {(r.ds.day, r.step): r["count"] for r in landed.groupBy("ds", "step").count().collect()} == {(3, 1): 2, (3, None): 1, (4, 1): 1, (2, None): 1}
    assert spark.read.parquet(f"{work}/out/quarantine").count() == 4


def test_landed_day_can_be_scored_in_batch(spark, tables, work):
    landed = stream_jobs.topic_to_bronze(spark, tables, work)
    day = landed.agg(F.max("ds")).first()[0]
    assert daily_scan(spark, f"{work}/bronze", day).count() == landed.where(F.col("ds") == day).count()
