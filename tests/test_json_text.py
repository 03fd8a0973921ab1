"""Payloads and request bodies that are nearly, but not exactly, one valid JSON object (made up for the test)."""

import pytest
from paysentry.functions.request_contract import with_checked_fields

FIELDS = '"step":1,"type":%s,"amount":2.5,"oldbalanceOrg":1,"newbalanceOrig":1,"oldbalanceDest":1,"newbalanceDest":1'
PLAIN = "{" + FIELDS % '"TRANSFER"' + "}"
NESTED = PLAIN[:-1] + ',"more":{}}'

ONE_OBJECT = [PLAIN, f" {PLAIN}\r\n", NESTED, PLAIN.replace("TRANSFER", "}")]
NOT_ONE_OBJECT = [
    " \n", "[]", "null", PLAIN.replace('"', "'"), f"[{PLAIN}]",
    *(text + tail for text in (PLAIN, NESTED) for tail in (" x", "]", "}", ",{}", "{}", "]}")),
]


@pytest.fixture(scope="module")
def read(spark):
    def run(function, texts):
        rows = spark.createDataFrame(list(enumerate(texts)), "i int, value string")
        return function(rows, "value").orderBy("i").collect()

    return run


def test_request_step_ending_in_a_newline_fails(read):
    rows = read(with_checked_fields, [PLAIN.replace(":1,", f":{step},", 1) for step in ('"12"', r'"12\n"')])
    assert [r.bad_fields for r in rows] == [[], ["step"]]
