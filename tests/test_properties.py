"""Property checks over generated rows: exact message round trip, request validation."""

import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from paysentry.plans.request_jobs import validate
from paysentry.schema import MESSAGE_FIELDS

from test_brute_force import validate_by_hand

doubles = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True))
texts = st.one_of(st.none(), st.text(max_size=30))
ints = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
row = st.tuples(ints, texts, doubles, texts, doubles, doubles, texts, doubles, doubles, ints, ints)

SCHEMA = (
    "step int, type string, amount double, nameOrig string, oldbalanceOrg double, newbalanceOrig double, "
    "nameDest string, oldbalanceDest double, newbalanceDest double, isFraud int, isFlaggedFraud int"
)
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))


json_scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**40), max_value=2**40),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=8),
    st.sampled_from(["3", "+7", "-2", "2.5", "1e3", "12,50", "5.0", " 4", "", "NaN", "007"]),
)
bodies = st.one_of(
    st.dictionaries(st.sampled_from(MESSAGE_FIELDS + ["Step", "memo"]), json_scalars, max_size=9).map(json.dumps),
    st.sampled_from(["", "null", "[1]", '"x"', "{", "not json"]),
)


@SLOW
@given(st.lists(bodies, min_size=1, max_size=60))
def test_validation_matches_contract(spark, generated):
    # Generated request bodies, made up for the test.
    rows = [(i, "2026-04-02 00:00:00", b) for i, b in enumerate(generated)]
    df = spark.createDataFrame(rows, "request_id long, received_at string, body string").selectExpr(
        "request_id", "cast(received_at as timestamp) as received_at", "body"
    )
    for r in validate(df).collect():
        bad, values = validate_by_hand(generated[r.request_id])
        assert r.bad_fields == bad, generated[r.request_id]
        for k in MESSAGE_FIELDS:
            assert same(r[k], values[k]), (k, generated[r.request_id])
