"""True rates for model scores: a step function that never falls, fitted by least squares.

Scores are summed up to one row per distinct score before the fit, and MLlib's
isotonic regression pools neighbours in parallel. Only the pools come to Spark's
driver. Applying the steps is a native expression.
"""

from __future__ import annotations

import math

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.operators.trees import search_tree

Steps = list[tuple[float, float]]


def fit_steps(rows: DataFrame, score: str, label: str) -> Steps:
    """Ascending (first score, rate) pairs; empty without rows. ``label`` is 0 or 1."""
    per_score = rows.groupBy(F.col(score).alias("score")).agg(F.avg(label).alias("rate"), F.count("*").cast("double").alias("rows"))
    if per_score.isEmpty():
        return []
    fitted = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="rows").fit(per_score)
    steps: Steps = []
    for boundary, rate in zip(fitted.boundaries.toArray().tolist(), fitted.predictions.toArray().tolist()):
        # A pool of several scores has two boundaries with the same rate.
        if not steps or rate != steps[-1][1]:
            steps.append((boundary, rate))
    return steps


def calibrated(score: Column, steps: Steps) -> Column:
    """The rate of the last step that begins at or below ``score``, or of the first step below them all."""
    if not steps:
        return F.lit(None).cast("double")
    tree = search_tree("score", [math.nextafter(first, -math.inf) for first, _ in steps[1:]])
    rates = {nid: steps[int(node[4])][1] for nid, node in tree.nodes.items() if node[0] is None}
    return F.when(score.isNotNull(), tree.leaf_result({"score": score}, rates))
