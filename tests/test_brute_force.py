"""Jobs without reference SQL, checked against plain-Python definitions or error bounds."""

import json
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from paysentry.plans import bronze_jobs, request_jobs, scoring_jobs, stream_jobs
from paysentry.schema import MESSAGE_FIELDS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
DOUBLES = MESSAGE_FIELDS[2:]


def _loads(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def decode_by_hand(raw):
    """The stream schema's decoding rules, written out in Python."""
    if raw is None or len(raw) == 0:
        return dict.fromkeys(MESSAGE_FIELDS), False
    obj = _loads(bytes(raw).decode("utf-8", errors="replace"))
    if not isinstance(obj, dict):
        return dict.fromkeys(MESSAGE_FIELDS), True
    out, corrupt = {}, False
    for name in MESSAGE_FIELDS:
        v = obj.get(name)
        if v is None:
            out[name] = None
        elif name == "step":
            ok = isinstance(v, int) and not isinstance(v, bool) and INT_MIN <= v <= INT_MAX
            out[name], corrupt = (v, corrupt) if ok else (None, True)
        elif name == "type":
            out[name] = v if isinstance(v, str) else json.dumps(v)
        else:
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
            out[name], corrupt = (float(v), corrupt) if ok else (None, True)
    return out, corrupt


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decode_matches_python(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    raw = {(r.partition, r.offset): r.value for r in stream_jobs.topic_records(spark, tables).collect()}
    for r in stream_jobs.decode_topic_records(spark, tables).collect():
        fields, corrupt = decode_by_hand(raw[(r.partition, r.offset)])
        assert r.corrupt == corrupt, raw[(r.partition, r.offset)]
        for name in MESSAGE_FIELDS:
            a, b = r[name], fields[name]
            same = a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))
            assert same, (name, a, b, raw[(r.partition, r.offset)])


DIGITS = re.compile(r"^[+-]?[0-9]+$")
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def validate_by_hand(body):
    """The request contract, written out in Python."""
    obj = _loads(body) if body is not None else None
    if not isinstance(obj, dict):
        return ["body"], dict.fromkeys(MESSAGE_FIELDS)
    values = {}
    step = obj.get("step")
    if isinstance(step, bool):
        step = None
    elif isinstance(step, int):
        pass
    elif isinstance(step, float) and math.isfinite(step) and step == int(step):
        step = int(step)
    elif isinstance(step, str) and DIGITS.match(step):
        step = int(step)
    else:
        step = None
    values["step"] = step if step is not None and INT_MIN <= step <= INT_MAX else None
    values["type"] = obj.get("type") if isinstance(obj.get("type"), str) else None
    for name in DOUBLES:
        v = obj.get(name)
        if isinstance(v, bool):
            v = None
        elif isinstance(v, (int, float)):
            v = float(v)
        elif isinstance(v, str) and DECIMAL.match(v):
            v = float(v)
        else:
            v = None
        if name == "amount" and v is not None and not (v > 0):
            v = None
        values[name] = v
    return [n for n in MESSAGE_FIELDS if values[n] is None], values


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_request_validation_matches_python(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    bodies = {r.request_id: r.body for r in request_jobs.read_requests(spark, tables).collect()}
    got = request_jobs.validate(request_jobs.read_requests(spark, tables)).collect()
    assert len(got) == len(bodies)
    for r in got:
        bad, values = validate_by_hand(bodies[r.request_id])
        assert r.bad_fields == bad, bodies[r.request_id]
        for name in MESSAGE_FIELDS:
            a, b = r[name], values[name]
            same = a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))
            assert same, (name, a, b, bodies[r.request_id])


def _rank_ok(values, q, value, err):
    n = len(values)
    below = sum(1 for v in values if v < value)
    at_or_below = sum(1 for v in values if v <= value)
    return value in values and below <= (q + err) * n and at_or_below >= (q - err) * n


def test_score_quantiles_within_bounds(spark, tables):
    probs = [r.probability for r in scoring_jobs.score_probability(spark, tables).select("probability").collect()]
    for r in scoring_jobs.score_quantiles_approx(spark, tables).collect():
        assert _rank_ok(probs, r.q, r.value, 0.001), r


def test_alert_budget_threshold(spark, tables):
    probs = [r.probability for r in scoring_jobs.score_probability(spark, tables).select("probability").collect()]
    r = scoring_jobs.alert_threshold_for_budget(spark, tables).first()
    assert _rank_ok(probs, 1 - r.budget, r.threshold, 0.0005)
    assert r.alerts == sum(1 for p in probs if p > r.threshold)
    assert r.alert_share == r.alerts / len(probs)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_amount_quantiles_within_bounds(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = bronze_jobs.bronze(spark, tables).select("type", "amount").collect()
    groups = {}
    for r in rows:
        if r.amount is not None and not math.isnan(r.amount):
            groups.setdefault(r.type, []).append(r.amount)
    got = bronze_jobs.amount_quantiles_by_type(spark, tables).collect()
    assert {r.type for r in got} == set(groups)
    for r in got:
        assert r.amounts == len(groups[r.type])
        assert _rank_ok(groups[r.type], r.q, r.value, 0.01), r


def test_distinct_senders_within_five_percent(spark, tables):
    exact = (
        bronze_jobs.bronze(spark, tables)
        .groupBy("ds")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("nameOrig").alias("senders"))
        .collect()
    )
    exact = {r.ds: r for r in exact}
    for r in bronze_jobs.distinct_senders_approx(spark, tables).collect():
        assert r.rows == exact[r.ds].rows
        assert abs(r.senders - exact[r.ds].senders) <= 0.05 * exact[r.ds].senders


def test_hourly_stream_counts_equal_batch(spark, tables, work):
    hourly = {r.hour_start: (r.records, r.alerts) for r in stream_jobs.stream_hourly_alert_counts(spark, tables, work).collect()}
    scored = stream_jobs.split_alerts(spark, tables)
    batch = (
        stream_jobs.topic_records(spark, tables)
        .join(scored.select("partition", "offset", "is_fraud_alert"), ["partition", "offset"], "left")
        .groupBy(F.date_trunc("hour", "timestamp").alias("h"))
        .agg(F.count(F.lit(1)).alias("records"), F.count_if("is_fraud_alert").alias("alerts"))
        .collect()
    )
    assert hourly == {r.h: (r.records, r.alerts) for r in batch}


def test_inference_stamp_is_single(spark, tables):
    stamped = bronze_jobs.inference_stamp(spark, tables)
    assert stamped.select("inference_timestamp").distinct().count() == 1
    assert stamped.count() == bronze_jobs.bronze(spark, tables).count()


def test_repeated_payloads_same_with_and_without_broadcast(spark, tables):
    from paysentry.operators.repeats import repeated_payloads

    records = stream_jobs.topic_records(spark, tables).where(F.col("value").isNotNull() & (F.length("value") > 0))
    ids = ["topic", "partition", "offset"]
    small = repeated_payloads(records, "value", ids, "timestamp").collect()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = repeated_payloads(records, "value", ids, "timestamp").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(map(repr, small)) == sorted(map(repr, large)) and small
