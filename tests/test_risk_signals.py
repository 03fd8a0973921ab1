"""Account signals over made-up transfers: real bursts count, repeated deliveries of one transfer do not."""

import datetime as dt

from paysentry.plans import risk_signals as R
from paysentry.schema import BRONZE_COLUMNS

DAY = dt.date(2026, 1, 2)
DDL = (
    "step int, type string, amount double, nameOrig string, oldbalanceOrg double, newbalanceOrig double, "
    "nameDest string, oldbalanceDest double, newbalanceDest double, isFraud int, isFlaggedFraud int, ds date"
)


def transfers(spark, *rows):
    full = [(step, kind, amount, sender, 0.0, 0.0, receiver, 0.0, 0.0, fraud, 0, DAY) for step, kind, amount, sender, receiver, fraud in rows]
    return spark.createDataFrame(full, DDL).select(*BRONZE_COLUMNS)


def test_burst_counts_and_copies_do_not(spark):
    burst = [(5, "TRANSFER", 10.0 + i, "C1", f"C9{i}", 0) for i in range(3)]
    delivered_often = [(5, "TRANSFER", 10.0, "C2", "C90", fraud) for fraud in (0, 1, None, 0)]
    rows = R.sender_velocity(transfers(spark, *burst, burst[0], *delivered_often)).collect()
    assert [(r.nameOrig, r.transfers, r.amount_sum, r.receivers, r.fraud_rows) for r in rows] == [("C1", 3, 33.0, 3, 0)]


def test_fan_in_takes_the_highest_label_of_copies(spark):
    rows = [(1, "TRANSFER", 5.0, f"C{i}", "C9", 0) for i in range(3)]
    got = R.receiver_fan_in(transfers(spark, *rows, (1, "TRANSFER", 5.0, "C0", "C9", 1))).collect()
    assert [(r.senders, r.transfers, r.amount_sum, r.fraud_rows) for r in got] == [(3, 3, 15.0, 1)]


def test_mule_chain_counts_each_transfer_once(spark):
    stolen, cashed = (1, "TRANSFER", 50.0, "C1", "C2", 1), (20, "CASH_OUT", 49.0, "C2", "C3", 0)
    too_late = (26, "CASH_OUT", 1.0, "C2", "C3", 0)
    (got,) = R.mule_chains(transfers(spark, stolen, stolen, cashed, cashed, too_late)).collect()
    assert (got.mule, got.fraud_in, got.onward_transfers, got.onward_amount, got.onward_cash_outs) == ("C2", 1, 1, 49.0, 1)
