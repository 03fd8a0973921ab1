from pyspark.sql import functions as F

from paysentry.functions import decisions as D
from paysentry.schema import MESSAGE_SCHEMA


def test_rounded_decision_boundaries(spark):
    df = spark.createDataFrame([(0.5,), (0.5000004,), (0.5000005,), (0.5000006,)], "p double")
    rounded = D.rounded_probability(F.col("p"))
    got = df.select(rounded.alias("r"), D.decision_label(D.rounded_prediction(rounded)).alias("d")).collect()
    assert [r.d for r in got] == ["NOT FRAUD", "NOT FRAUD", "NOT FRAUD", "FRAUD"]
    assert got[2].r == 0.5


def test_alert_flag_is_unrounded(spark):
    df = spark.createDataFrame([(0.5,), (0.5000004,)], "p double")
    assert [r.a for r in df.select(D.alert_flag(F.col("p")).alias("a")).collect()] == [False, True]


def test_risky_gate_is_exact(spark):
    kinds = ["TRANSFER", "CASH_OUT", "PAYMENT", "transfer", " TRANSFER", "CASH‐OUT", "", None]
    df = spark.createDataFrame([(k,) for k in kinds], "type string")
    got = df.select(D.is_risky("type").alias("r"), D.gated_probability(F.lit(0.9), D.is_risky("type")).alias("g"))
    rows = got.collect()
    assert [r.r for r in rows] == [True, True, False, False, False, False, False, False]
    assert [r.g for r in rows] == [0.9, 0.9, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]


def test_contract_errors_on_typed_rows(spark):
    nan = float("nan")
    rows = [
        (1, "T", 0.0, 1.0, 1.0, 1.0, 1.0),
        (1, "T", -1.0, 1.0, 1.0, 1.0, 1.0),
        (1, "T", nan, 1.0, 1.0, 1.0, 1.0),
        (None, None, None, None, None, None, None),
        (-1, "", 2.5, -3.0, nan, 1.0, 1.0),
    ]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = [r.e for r in df.select(D.contract_errors().alias("e")).collect()]
    assert got[0] == ["amount"] and got[1] == ["amount"] and got[2] == ["amount"]
    assert got[3] == ["step", "type", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]
    assert got[4] == []
