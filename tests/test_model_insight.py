"""Input drift and calibrated rates against brute force."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F
from paysentry.operators import calibration
from paysentry.plans import model_insight as I
from paysentry.plans import scoring_jobs


def pooled_by_hand(pairs):
    """Least-squares rates that never fall, by pooling neighbours: distinct score -> rate."""
    pools = []
    for score in sorted({s for s, _ in pairs}):
        labels = [y for s, y in pairs if s == score]
        pools.append([[score], sum(labels), len(labels)])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return {s: total / n for scores, total, n in pools for s in scores}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_calibrated_rates_match_pooling_by_hand(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    scored = scoring_jobs.score_probability(spark, tables).select("margin", "probability", "isFraud", "ds").collect()
    first = sorted({r.ds for r in scored})[-7]
    rates = pooled_by_hand([(r.margin, r.isFraud) for r in scored if r.ds < first and r.isFraud in (0, 1)])
    expected = []
    for r in scored:
        if r.ds >= first:
            known = [s for s in rates if s <= r.margin]
            expected.append((r.probability, rates[max(known) if known else min(rates)]))
    got = sorted((r.probability, r.calibrated) for r in I.calibrated_probabilities(spark, tables).collect())
    assert len(got) == len(expected)
    for a, b in zip(got, sorted(expected)):
        assert a == pytest.approx(b, abs=1e-12)


def test_steps_hold_between_and_beyond_fitted_scores(spark):
    fitted = spark.createDataFrame([(1.0, 0), (2.0, 1), (2.0, 0), (3.0, 0), (5.0, 1)], "score double, label int")
    steps = calibration.fit_steps(fitted, "score", "label")
    scores = spark.createDataFrame([(0.0,), (1.5,), (2.0,), (4.9,), (5.0,), (9.0,), (None,)], "score double")
    got = [r[0] for r in scores.select(calibration.calibrated(F.col("score"), steps)).collect()]
    assert got == [0.0, 0.0, pytest.approx(1 / 3), pytest.approx(1 / 3), 1.0, 1.0, None]
    assert calibration.fit_steps(fitted.where("false"), "score", "label") == []
    assert scores.select(calibration.calibrated(F.col("score"), []).alias("c")).where("c IS NOT NULL").count() == 0


def test_expected_and_observed_rates_agree_on_later_drops(spark, data_root):
    rates = I.rates_by_drop(I.calibrated_probabilities(spark, os.path.join(data_root, "sf0.1"))).collect()
    assert len(rates) == 7 and all(isinstance(r.ds, dt.date) for r in rates)
    assert sum(r.expected for r in rates) == pytest.approx(sum(r.observed for r in rates), rel=0.15)
