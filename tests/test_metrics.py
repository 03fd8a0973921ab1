import random

import pytest
from pyspark.sql import functions as F

from paysentry.operators import metrics as M


def brute_force(labels, scores):
    """Average precision and ROC AUC by their definitions, in plain Python."""
    P = sum(labels)
    N = len(labels) - P
    ap = 0.0
    prev_recall = 0.0
    for t in sorted(set(scores), reverse=True):
        tp = sum(1 for l, s in zip(labels, scores) if s >= t and l == 1)
        fp = sum(1 for l, s in zip(labels, scores) if s >= t and l == 0)
        recall = tp / P if P else 0.0
        ap += (recall - prev_recall) * (tp / (tp + fp))
        prev_recall = recall
    wins = 0.0
    for lp, sp in zip(labels, scores):
        if lp != 1:
            continue
        for ln, sn in zip(labels, scores):
            if ln == 0:
                wins += 1.0 if sp > sn else 0.5 if sp == sn else 0.0
    auc = wins / (P * N) if P and N else None
    return ap, auc


def frame(spark, labels, scores):
    return spark.createDataFrame(list(zip(labels, scores)), "isFraud int, probability double")


def test_small_example(spark):
    df = frame(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    ranked = M.ranked_counts(df, "probability", "isFraud")
    ap = M.average_precision(ranked).first()
    auc = M.roc_auc(ranked).first()
    counts = M.confusion_counts(df, "isFraud", F.when(F.col("probability") > 0.5, 1).otherwise(0))
    f2 = counts.select(M.fbeta_col(2.0).alias("f2")).first().f2
    assert ap.average_precision == pytest.approx(0.833333, abs=1e-6)
    assert auc.roc_auc == pytest.approx(0.75)
    assert f2 == pytest.approx(0.555556, abs=1e-6)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_ranked_metrics_match_brute_force(spark, seed):
    rng = random.Random(seed)
    n = 400
    labels = [1 if rng.random() < 0.15 else 0 for _ in range(n)]
    # Few distinct values, so ties are common.
    scores = [round(rng.random(), 2) for _ in range(n)]
    df = frame(spark, labels, scores)
    ranked = M.ranked_counts(df, "probability", "isFraud", ranges=7)
    ap = M.average_precision(ranked).first().average_precision
    auc = M.roc_auc(ranked).first().roc_auc
    exp_ap, exp_auc = brute_force(labels, scores)
    assert ap == pytest.approx(exp_ap, abs=1e-12)
    assert auc == pytest.approx(exp_auc, abs=1e-12)
    curves = M.threshold_curves(ranked, "probability").collect()
    assert len(curves) == len(set(scores))
    for row in curves:
        assert row.tp + row.fp + row.fn + row.tn == n
        assert row.tp == sum(1 for l, s in zip(labels, scores) if s >= row.threshold and l == 1)


def test_grouped_ranked_metrics(spark):
    rng = random.Random(7)
    rows = [(g, 1 if rng.random() < 0.3 else 0, round(rng.random(), 1)) for g in range(3) for _ in range(50)]
    df = spark.createDataFrame(rows, "g int, isFraud int, probability double")
    got = {r.g: r for r in M.ranked_summary(M.ranked_counts(df, "probability", "isFraud", ["g"]), "probability", ["g"]).collect()}
    for g in range(3):
        labels = [l for gg, l, _ in rows if gg == g]
        scores = [s for gg, _, s in rows if gg == g]
        assert got[g].average_precision == pytest.approx(brute_force(labels, scores)[0], abs=1e-12)
        assert got[g].tp == sum(1 for l, s in zip(labels, scores) if l == 1 and s > 0.5)


def test_no_positives_gives_zero(spark):
    df = frame(spark, [0, 0, 0], [0.1, 0.6, 0.2])
    ranked = M.ranked_counts(df, "probability", "isFraud")
    assert M.average_precision(ranked).first().average_precision == 0.0
    assert M.roc_auc(ranked).first().roc_auc is None
    counts = M.confusion_counts(df, "isFraud", F.when(F.col("probability") > 0.5, 1).otherwise(0))
    row = counts.select(M.recall_col().alias("r"), M.fbeta_col().alias("f")).first()
    assert row.r == 0.0 and row.f == 0.0


def test_classification_summary(spark):
    df = frame(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    pred = F.when(F.col("probability") > 0.5, 1).otherwise(0)
    row = M.classification_summary(df, "isFraud", pred, F.col("probability")).first()
    assert row.rows == 4 and row.accuracy == 0.75
    # class 0: precision 2/3, recall 1; class 1: precision 1, recall 1/2.
    assert row.precision_weighted == pytest.approx((2 / 3 + 1) / 2)
    assert row.recall_weighted == pytest.approx(0.75)
    f0, f1 = 2 * (2 / 3) / (2 / 3 + 1), 2 * 0.5 / 1.5
    assert row.f1_weighted == pytest.approx((f0 + f1) / 2)
    import math

    expected = -(math.log(0.9) + math.log(0.6) + math.log(0.35) + math.log(0.8)) / 4
    assert row.log_loss == pytest.approx(expected)


def test_ranking_metrics_survive_large_counts(spark):
    from paysentry.operators import metrics

    # Two scores: 4e9 positives above, 1e12 negatives below.
    rows = [(0.9, 4 * 10**9, 0, 4 * 10**9, 0, 4 * 10**9, 10**12), (0.1, 0, 10**12, 4 * 10**9, 10**12, 4 * 10**9, 10**12)]
    ranked = spark.createDataFrame(rows, "score double, pos long, neg long, cum_pos long, cum_neg long, P long, N long")
    assert metrics.average_precision(ranked).first().average_precision == 1.0
    assert metrics.roc_auc(ranked).first().roc_auc == 1.0
    assert metrics.ranked_summary(ranked, "score").first().average_precision == 1.0


def test_ranges_are_numbered_by_group_and_falling_score(spark):
    rng = random.Random(5)
    rows = [(g, rng.random(), rng.randint(0, 1)) for g in ("a", "b", "c") for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, probability double, isFraud int")
    ranked = M.ranked_counts(df, "probability", "isFraud", ["g"], ranges=11)
    got = {(r.g, r.probability): (r.cum_pos, r.cum_neg, r.P, r.N) for r in ranked.collect()}
    assert len(got) == len(rows)
    for group, score, _ in rows:
        labels = [(label, s >= score) for g, s, label in rows if g == group]
        positives, negatives = ([above for label, above in labels if label == kind] for kind in (1, 0))
        assert got[group, score] == (sum(positives), sum(negatives), len(positives), len(negatives))
