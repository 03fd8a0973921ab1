import math

from paysentry.functions.features import FEATURE_SQL, with_balance_features
from paysentry.schema import MESSAGE_SCHEMA

NAN = float("nan")

# The five labelled rows of the training example, with their expected features.
FIVE_ROWS = [
    (1, "CASH_OUT", 500.0, 1000.0, 500.0, 0.0, 500.0, (0.0, 0.0, 0, 0)),
    (1, "TRANSFER", 15000.0, 15000.0, 0.0, 0.0, 15000.0, (0.0, 0.0, 1, 0)),
    (2, "PAYMENT", 50.0, 100.0, 50.0, 0.0, 0.0, (0.0, 50.0, 0, 0)),
    (2, "CASH_OUT", 200.0, 200.0, 0.0, 100.0, 300.0, (0.0, 0.0, 1, 0)),
    (3, "TRANSFER", 50000.0, 0.0, 0.0, 0.0, 50000.0, (50000.0, 0.0, 1, 0)),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_five_row_features(spark):
    df = with_balance_features(frame(spark, [r[:7] for r in FIVE_ROWS]))
    got = [
        (r.errorBalanceOrig, r.errorBalanceDest, r.is_account_empty, r.is_error_destiny_suspicious)
        for r in df.collect()
    ]
    assert got == [r[7] for r in FIVE_ROWS]


def test_empty_account_boundaries(spark):
    values = [0.01, 0.011, -5.0, NAN, None]
    rows = [(1, "T", 1.0, 1.0, v, 0.0, 0.0) for v in values]
    got = [r.is_account_empty for r in with_balance_features(frame(spark, rows)).collect()]
    assert got == [1, 0, 1, 0, 0]


def test_suspicious_destination_boundaries(spark):
    # errorBalanceDest = oldbalanceDest + amount - newbalanceDest with amount 1 and new 1.
    errors = [10000.0, 10000.01, -20000.0]
    rows = [(1, "T", 1.0, 0.0, 0.0, e, 1.0) for e in errors]
    rows += [(1, "T", 1.0, 0.0, 0.0, NAN, 1.0), (1, "T", 1.0, 0.0, 0.0, None, 1.0)]
    got = [r.is_error_destiny_suspicious for r in with_balance_features(frame(spark, rows)).collect()]
    assert got == [0, 1, 0, 0, 0]


def test_nan_operand_gives_null_error(spark):
    rows = [(1, "T", NAN, 1.0, 1.0, 1.0, 1.0), (1, "T", 1.0, None, 1.0, 1.0, 1.0)]
    got = with_balance_features(frame(spark, rows)).collect()
    assert got[0].errorBalanceOrig is None and got[0].errorBalanceDest is None
    assert got[1].errorBalanceOrig is None and got[1].errorBalanceDest == 1.0


def test_balanced_row_is_not_rounded(spark):
    row = (1, "T", 0.1, 0.3, 0.2, 0.0, 0.0)
    got = with_balance_features(frame(spark, [row])).first()
    assert got.errorBalanceOrig == (0.2 + 0.1) - 0.3
    assert got.errorBalanceOrig != 0.0


def test_feature_sql_matches_columns(spark):
    rows = [r[:7] for r in FIVE_ROWS] + [(4, "X", NAN, None, 0.01, 5.0, -9999.0), (5, "Y", 2.0, 1.0, NAN, 1e9, 0.0)]
    df = frame(spark, rows)
    df.createOrReplaceTempView("__features_input")
    by_sql = spark.sql(FEATURE_SQL.replace("__THIS__", "__features_input")).collect()
    by_cols = with_balance_features(df).collect()

    def same(a, b):
        return (a is None and b is None) or (a == b) or (isinstance(a, float) and math.isnan(a) and math.isnan(b))

    for a, b in zip(by_sql, by_cols):
        for name in ("errorBalanceOrig", "errorBalanceDest", "is_account_empty", "is_error_destiny_suspicious"):
            assert same(a[name], b[name]), (name, a, b)
    assert dict(by_sql[0].asDict()).keys() == dict(by_cols[0].asDict()).keys()
    assert by_sql[0].asDict() == by_cols[0].asDict()
