import pytest

from paysentry.plans.request_jobs import decide, validate
from paysentry.operators.trees import load_ensemble

FULL = '"oldbalanceOrg": 10.0, "newbalanceOrig": 0.0, "oldbalanceDest": 0.0, "newbalanceDest": 5.0'


def body(step="1", type_='"TRANSFER"', amount="5.0", rest=FULL):
    return "{" + f'"step": {step}, "type": {type_}, "amount": {amount}, {rest}' + "}"


# Made-up request bodies for the test, one per contract case.
CASES = [
    (1, body(amount="0"), ["amount"]),
    (2, body(amount="-1"), ["amount"]),
    (3, body(amount="NaN"), ["amount"]),
    (4, '{"step": 1, "type": "TRANSFER", ' + FULL + "}", ["amount"]),
    (5, body(step="1.5"), ["step"]),
    (6, body(amount='"2.5"'), []),
    (7, body(step='"3"'), []),
    (8, body(step="1.0"), []),
    (9, body(step="-1"), []),
    (10, body(rest=FULL.replace("10.0", "-10.0")), []),
    (11, body(type_='""'), []),
    (12, body(type_="7"), ["type"]),
    (13, body(amount='"12,50"'), ["amount"]),
    (14, body(step="3000000000"), ["step"]),
    (15, body(step='"5.0"'), ["step"]),
    (16, body(step="null"), ["step"]),
    (17, "not json", ["body"]),
    (18, "", ["body"]),
    (19, None, ["body"]),
    (20, "[1, 2]", ["body"]),
    (21, '"TRANSFER"', ["body"]),
    (22, "null", ["body"]),
    (23, '{"step": 1, "type": "TRAN', ["body"]),
    (24, body(rest=FULL.replace("10.0", "NaN")), []),
    (25, body(type_='"\\u0054RANSFER"'), []),
    (26, '{"Step": 1}', ["step", "type", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]),
]


def test_contract_validation(spark):
    rows = [(rid, "2026-04-02 10:00:00", b) for rid, b, _ in CASES]
    df = spark.createDataFrame(rows, "request_id long, received_at string, body string").selectExpr(
        "request_id", "cast(received_at as timestamp) as received_at", "body"
    )
    got = {r.request_id: r for r in validate(df).collect()}
    for rid, _, expected in CASES:
        assert got[rid].bad_fields == expected, (rid, got[rid])
        assert got[rid].valid == (expected == [])
    assert got[7].step == 3 and got[8].step == 1 and got[6].amount == 2.5
    assert got[25].type == "TRANSFER"
    assert got[24].oldbalanceOrg != got[24].oldbalanceOrg  # NaN balance kept
    assert got[17].step is None and got[17].type is None


def test_repeated_log_lines_count_once(spark):
    rows = [(1, "2026-04-02 10:00:00", body())] * 3 + [(2, "2026-04-02 10:00:05", body())]
    df = spark.createDataFrame(rows, "request_id long, received_at string, body string").selectExpr(
        "request_id", "cast(received_at as timestamp) as received_at", "body"
    )
    assert validate(df).count() == 2


def test_decisions_follow_rule_and_model(spark, tables):
    model = load_ensemble(spark.read.parquet(f"{tables}/model_trees.parquet"))
    rows = [
        (1, "2026-04-02 10:00:00", body(type_='"PAYMENT"')),
        (2, "2026-04-02 10:00:00", body(type_='"transfer"')),
        (3, "2026-04-02 10:00:00", body()),
    ]
    df = spark.createDataFrame(rows, "request_id long, received_at string, body string").selectExpr(
        "request_id", "cast(received_at as timestamp) as received_at", "body"
    )
    got = {r.request_id: r for r in decide(validate(df), model).collect()}
    for rid in (1, 2):
        assert got[rid].decision == "NOT FRAUD" and got[rid].probability == 0.0
        assert got[rid].prediction is None and got[rid].note
    assert got[3].note is None and got[3].prediction in (0, 1)
    assert got[3].probability == round(got[3].probability, 6)
    assert all(r.status == "SUCCESS" for r in got.values())


def test_decision_days_are_utc_in_any_session_zone(spark, tables):
    from paysentry.plans.request_jobs import daily_decision_counts

    utc = sorted(tuple(r) for r in daily_decision_counts(spark, tables).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = sorted(tuple(r) for r in daily_decision_counts(spark, tables).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == shifted


def test_written_requests_and_rejects_match_the_contract(spark, tables):
    from collections import Counter

    from paysentry.plans.request_jobs import read_requests, request_reject_summary, validate_requests

    checked = validate(read_requests(spark, tables)).collect()
    written = validate_requests(spark, tables).collect()
    assert sorted(map(repr, written)) == sorted(map(repr, checked))
    fields = Counter(field for r in checked for field in r.bad_fields)
    assert {r.field: r.rejected_requests for r in request_reject_summary(spark, tables).collect()} == fields


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feedback_rows_match_brute_force(spark, data_root, folder):
    import math

    from paysentry.plans.request_jobs import feedback_training_rows, read_requests

    tables = f"{data_root}/{folder}"
    bodies = {r.request_id: r.body for r in read_requests(spark, tables).collect()}
    typed = {r.request_id: r for r in validate(read_requests(spark, tables)).collect() if r.valid}
    reports = [r for r in spark.read.parquet(f"{tables}/decision_outcomes.parquet").collect() if r.is_fraud in (0, 1)]
    ids, latest = {}, {}
    for request_id in typed:
        ids.setdefault(bodies[request_id], []).append(request_id)
    for r in reports:
        if r.request_id in typed:
            body = bodies[r.request_id]
            latest[body] = max(latest.get(body, (r.reported_at, r.is_fraud)), (r.reported_at, r.is_fraud))
    expected = {}
    for body, (reported_at, label) in latest.items():
        row = typed[ids[body][0]]
        money = (row.amount, row.oldbalanceOrg, row.newbalanceOrig, row.oldbalanceDest, row.newbalanceDest)
        if not any(map(math.isnan, money)):
            error = row.newbalanceOrig + row.amount - row.oldbalanceOrg
            expected[min(ids[body])] = (row.step, *money, error, label, reported_at)
    got = feedback_training_rows(spark, tables).collect()
    assert len(got) == len(expected) > 0
    assert {r.request_id: (*r[1:8], r.isFraud, r.labelled_at) for r in got} == expected


def test_a_late_report_on_a_retry_relabels_its_transfer(spark):
    from paysentry.plans.request_jobs import labelled_requests

    # Invented requests: 1 and 2 are retries, 3 is another transfer, 4 is never reported.
    requests = spark.createDataFrame(
        [(2, body()), (1, body()), (1, body()), (3, body(type_='"PAYMENT"')), (4, body(type_='"DEBIT"'))], "request_id long, body string"
    )
    reports = [(2, "2026-04-03", 1), (1, "2026-04-02", 0), (3, "2026-04-02", 0), (3, "2026-04-02", 1), (3, "2026-04-09", None), (9, "2026-04-02", 1)]
    outcomes = spark.createDataFrame(reports, "request_id long, reported_at string, is_fraud int")
    got = labelled_requests(requests, outcomes.union(outcomes)).collect()
    assert {(r.request_id, r.isFraud, r.labelled_at) for r in got} == {(1, 1, "2026-04-03"), (3, 1, "2026-04-02")}
    assert len(got) == 2
