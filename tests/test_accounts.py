"""Account history, rings and money trails over made-up transfers and against brute force."""

import datetime as dt
import os

import pytest

from paysentry.operators import money_trails
from paysentry.operators.money_trails import follow_money
from paysentry.plans import account_jobs as A
from paysentry.plans.bronze_jobs import bronze
from paysentry.schema import BRONZE_COLUMNS

DDL = (
    "step int, type string, amount double, nameOrig string, oldbalanceOrg double, newbalanceOrig double, "
    "nameDest string, oldbalanceDest double, newbalanceDest double, isFraud int, isFlaggedFraud int, ds date"
)


def transfers(spark, *rows):
    full = [(step, kind, amount, a, 0.0, 0.0, b, 0.0, 0.0, fraud, 0, dt.date(2026, 1, 2)) for step, kind, amount, a, b, fraud in rows]
    return spark.createDataFrame(full, DDL).select(*BRONZE_COLUMNS)


def trails_by_hand(payments, origins):
    """Every trail, searched hop by hop with all arrivals kept."""
    found = {}
    for account, step in origins:
        ends, hops = {(account, step)}, 0
        while ends:
            hops += 1
            ends = {(q, s) for at, since in ends for p, q, s in payments if p == at and s > since}
            for q, s in ends:
                old = found.get((account, step, q), (hops, s))
                found[account, step, q] = (old[0], min(old[1], s))
    return {(*key, *value) for key, value in found.items()}


@pytest.mark.parametrize("legs_per_part", [20_000, 2])
def test_trails_match_brute_force(spark, monkeypatch, legs_per_part):
    monkeypatch.setattr(money_trails, "LEGS_PER_PART", legs_per_part)
    # Made-up payments: a hub that pays everybody, loops, a faster way with more hops and equal steps.
    payments = [("hub", f"c{i % 7}", 5 + i) for i in range(20)] + [(f"c{i}", f"c{i + 1}", 9 + 2 * i) for i in range(6)]
    payments += [("c1", "hub", 8), ("a", "b", 2), ("a", "e", 30), ("b", "d", 3), ("d", "e", 4), ("e", "a", 4), ("e", "f", 5), ("a", "hub", 2), ("f", None, 9)]
    origins = [("a", 1), ("a", 2), ("hub", 4), ("f", 1), ("nobody", 1)]
    got = follow_money(
        spark.createDataFrame(payments, "payer string, payee string, step int"),
        spark.createDataFrame(origins * 2, "origin_account string, origin_step int"),
    )
    assert got.columns == ["origin_account", "origin_step", "account", "hops", "first_step"]
    assert sorted(map(tuple, got.collect())) == sorted(trails_by_hand([p for p in payments if None not in p], origins))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_trails_of_the_tables_match_brute_force(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    payments, origins = set(), set()
    for r in bronze(spark, tables).select("type", "nameOrig", "nameDest", "step", "isFraud").collect():
        payer, payee = (r.nameDest, r.nameOrig) if r.type == "CASH_IN" else (r.nameOrig, r.nameDest)
        if None not in (payer, payee, r.step):
            payments.add((payer, payee, r.step))
            if r.isFraud == 1:
                origins.add((payee, r.step))
    by_payer = {}
    for p in payments:
        by_payer.setdefault(p[0], []).append(p)
    expected = set()
    for origin in origins:
        near, grown = {origin[0]}, set()
        while near != grown:
            grown = set(near)
            near |= {q for at in grown for _, q, _ in by_payer.get(at, ())}
        expected |= trails_by_hand([p for at in near for p in by_payer.get(at, ())], [origin])
    assert {tuple(r) for r in A.money_trails(spark, tables).collect()} == expected


def test_later_transfers_change_no_earlier_history(spark):
    early = [(10, "TRANSFER", 5.0, "C1", "C2", 0), (33, "TRANSFER", 7.0, "C1", "C2", 0), (34, "TRANSFER", 1.0, "C1", "C3", 0), (35, "DEBIT", None, "C1", None, 0)]
    late = [(34, "TRANSFER", 99.0, "C1", "C2", 1), (40, "TRANSFER", 99.0, "C1", "C2", 1)]

    def history(*rows):
        table = A.with_account_history(A.distinct_transfers(transfers(spark, *rows)))
        return {(r.step, r.amount): (r.sent_24h, r.sent_amount_24h, r.received_24h, r.received_amount_24h) for r in table.collect()}

    before = history(*early, early[0])
    assert before == {(10, 5.0): (0, 0.0, 0, 0.0), (33, 7.0): (1, 5.0, 1, 5.0), (34, 1.0): (2, 12.0, 0, 0.0), (35, None): (2, 8.0, 0, 0.0)}
    after = history(*early, *late)
    assert {key: after[key] for key in before if key[0] <= 34} == {key: before[key] for key in before if key[0] <= 34}


def test_merchants_connect_nobody(spark, tables):
    rows = [(1, "TRANSFER", 5.0, "C1", "C2", 1), (2, "TRANSFER", 6.5, "C3", "C2", 1), (3, "PAYMENT", 1.0, "C3", "M1", 1), (3, "PAYMENT", 1.0, "C9", "M1", 1)]
    rows += [(4, "TRANSFER", 2.0, "C7", "C7", 1), (5, "TRANSFER", None, "C8", "C80", 1), (5, "TRANSFER", 1.0, "C8", None, 1)]
    got = A.account_rings_of(transfers(spark, *rows, rows[0]), A.stored_model(spark, tables)).collect()
    ring = ("C1", 3, 2, 2, 11.5)
    assert {r.account: tuple(r)[1:] for r in got} == {
        "C1": ring, "C2": ring, "C3": ring, "C7": ("C7", 1, 1, 1, 2.0), "C8": ("C8", 2, 1, 1, 0.0), "C80": ("C8", 2, 1, 1, 0.0)
    }
