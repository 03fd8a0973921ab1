from paysentry.operators.columns import drop_columns, strip_labels
from paysentry.operators.dedup import distinct_rows

NAN = float("nan")


def test_distinct_merges_null_and_nan(spark):
    rows = [
        (1, "A", NAN, 0),
        (1, "A", None, 0),
        (1, "A", NAN, 0),
        (1, "A", 5.0, 0),
        (1, "A", 5.0, 1),
        (1, " A", 5.0, 0),
    ]
    df = spark.createDataFrame(rows, "step int, type string, amount double, isFraud int")
    got = sorted(distinct_rows(df).collect(), key=lambda r: (r.type, r.amount is None, r.amount or 0, r.isFraud))
    assert len(got) == 4
    assert any(r.amount is None and r.type == "A" for r in got)
    assert not any(r.amount is not None and r.amount != r.amount for r in got)


def test_label_only_difference_survives_as_two_rows(spark):
    rows = [(1, "A", 5.0, 0, 0), (1, "A", 5.0, 1, 0), (1, "A", 5.0, 1, 0)]
    df = spark.createDataFrame(rows, "step int, type string, amount double, isFraud int, isFlaggedFraud int")
    silver = strip_labels(distinct_rows(df))
    assert silver.columns == ["step", "type", "amount"]
    assert silver.count() == 2


def test_tolerant_drop(spark):
    df = spark.createDataFrame([(1, 2)], "a int, B int")
    assert drop_columns(df, ["missing"]).columns == ["a", "B"]
    assert drop_columns(df, ["b"]).columns == ["a", "B"]
    assert drop_columns(df, ["a", "missing"]).columns == ["B"]
