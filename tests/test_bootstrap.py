"""Error bars of model metrics against resampling the rows themselves."""

import numpy as np
import pytest

from paysentry.operators import bootstrap
from paysentry.operators.metrics import average_precision, ranked_counts


def metrics_by_hand(score, label):
    order = np.argsort(-score, kind="stable")
    score, label = score[order], label[order]
    last = np.append(np.flatnonzero(np.diff(score)), len(score) - 1)
    tp, n = label.cumsum()[last], last + 1
    alerted = score > 0.5
    positives, caught, false = label.sum(), label[alerted].sum(), (1 - label[alerted]).sum()
    return (
        caught / positives if positives else 0.0,
        5 * caught / (caught + 4 * positives + false) if caught else 0.0,
        (np.diff(tp, prepend=0) * tp / n).sum() / positives if positives else 0.0,
    )


@pytest.fixture(scope="module")
def scored():
    rng = np.random.default_rng(7)
    label = (rng.random(600) < 0.15).astype(int)
    good, poor = (np.round(np.clip(label * lift + rng.random(600) * 0.7, 0, 1), 2) for lift in (0.35, 0.1))
    return poor, good, label


def test_intervals_match_plain_resampling(spark, scored, monkeypatch):
    # Small slices, so that equal scores lie in two of them.
    monkeypatch.setattr(bootstrap, "SLICE_GROUPS", 7)
    monkeypatch.setattr(bootstrap, "RANGES", 4)
    poor, good, label = scored
    rows = spark.createDataFrame([(float(a), float(b), int(y)) for a, b, y in zip(poor, good, label)], "old double, new double, y int")
    got = {r.metric: r for r in bootstrap.compare_models(rows.repartition(3), "old", "new", "y").collect()}
    rng, resampled = np.random.default_rng(8), []
    for _ in range(4000):
        drawn = rng.integers(0, len(label), len(label))
        old, new = (np.array(metrics_by_hand(s[drawn], label[drawn])) for s in (poor, good))
        resampled.append((old, new, new - old))
    exact = [metrics_by_hand(s, label) for s in (poor, good)]
    for i, metric in enumerate(bootstrap.METRICS):
        row = got[metric]
        assert (row.old, row.new) == pytest.approx((exact[0][i], exact[1][i]))
        for part, name in enumerate(("old", "new", "gap")):
            values = np.array([r[part][i] for r in resampled])
            low, high = row[f"{name}_low"], row[f"{name}_high"]
            assert (values < low).mean() <= 0.04 and (values <= low).mean() >= 0.01, (metric, name)
            assert (values > high).mean() <= 0.04 and (values >= high).mean() >= 0.01, (metric, name)
    again = {r.metric: r for r in bootstrap.compare_models(rows, "old", "new", "y").collect()}
    assert all(tuple(again[m])[1:] == pytest.approx(tuple(got[m])[1:]) for m in got)


def test_equal_models_have_no_gap(spark, scored):
    rows = spark.createDataFrame([(float(a), int(y)) for a, y in zip(scored[1], scored[2])], "a double, y int").selectExpr("a", "a as b", "y")
    for row in bootstrap.compare_models(rows, "a", "b", "y", resamples=200).collect():
        assert (row.gap, row.gap_low, row.gap_high) == (0.0, 0.0, 0.0)
    exact = average_precision(ranked_counts(rows, "a", "y")).first().average_precision
    assert {r.metric: r.a for r in bootstrap.compare_models(rows, "a", "b", "y", resamples=40).collect()}["average_precision"] == pytest.approx(exact)
