"""Error bars for model metrics: the same metrics on many resamples of the test rows.

In a resample every row counts as often as it was drawn, which is a Poisson number
with mean 1. Rows with equal scores and labels are drawn together, so the work
depends on distinct scores and not on rows. The draws are seeded by those scores and
the label: reruns agree, and models compared on one resample see the same rows.

Average precision needs running sums by falling score. Distinct scores are dealt
out in ranges, as for the exact metric, and each range keeps one sum per resample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.session import reliable_checkpoint

RESAMPLES = 2000
# Ranges of falling scores that are summed up in parallel.
RANGES = 200
# Groups of equal rows whose draws are held at once.
SLICE_GROUPS = 1000
METRICS = ["recall", "f2", "average_precision"]


def draws(seeds: np.ndarray, rows: np.ndarray, resamples: int) -> np.ndarray:
    """How often each resample (column) draws from each group of equal rows; column 0 holds the rows themselves."""
    drawn = [np.random.default_rng(int(seed) & (2**64 - 1)).poisson(n, resamples) for seed, n in zip(seeds, rows)]
    return np.column_stack([rows, np.array(drawn, np.int64).reshape(len(rows), resamples)]).astype(np.float64)


def _by_score(batches: Iterator[pd.DataFrame], score: str, resamples: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of falling, distinct scores with the positives and negatives that each resample (column) draws there.

    A score whose groups lie in two slices comes twice.
    """
    for batch in batches:
        for first in range(0, len(batch), SLICE_GROUPS):
            pdf = batch.iloc[first : first + SLICE_GROUPS]
            drawn = draws(pdf["seed"].to_numpy(), pdf["rows"].to_numpy(), resamples)
            positive = pdf["label"].to_numpy()[:, None] == 1
            scores, starts = np.unique(-pdf[score].to_numpy(), return_index=True)
            yield -scores, np.add.reduceat(np.where(positive, drawn, 0.0), starts), np.add.reduceat(np.where(positive, 0.0, drawn), starts)


def resampled_metrics(groups: DataFrame, score: str, resamples: int = RESAMPLES, threshold: float = 0.5) -> DataFrame:
    """(resample, recall, f2, average_precision) of one model; resample 0 is the test rows themselves.

    ``groups`` has the model's ``score``, label (0 or 1), rows and seed.
    """
    falling = F.desc(score)
    ranged = groups.repartitionByRange(RANGES, falling).sortWithinPartitions(falling)
    ranged = reliable_checkpoint(ranged)

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        drawn = np.zeros((2, resamples + 1))
        for _, positives, negatives in _by_score(batches, score, resamples):
            drawn += [positives.sum(axis=0), negatives.sum(axis=0)]
        if drawn.any():
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "positives": [drawn[0]], "negatives": [drawn[1]]})

    # One row of sums for each of at most RANGES ranges.
    higher: dict[int, np.ndarray] = {}
    above = np.zeros((2, resamples + 1))
    for row in sorted(ranged.mapInPandas(totals, "part int, positives array<double>, negatives array<double>").collect()):
        higher[row["part"]] = above
        above = above + [row["positives"], row["negatives"]]

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        start = higher.get(TaskContext.get().partitionId())
        if start is None:
            return
        tp, fp = start
        precision_sum, caught, false, last = np.zeros((4, resamples + 1))
        last_score = None
        for scores, positives, negatives in _by_score(batches, score, resamples):
            if scores[0] == last_score:
                # The score goes on: take back what it has counted for so far.
                precision_sum -= last * tp / np.maximum(tp + fp, 1)
                positives[0] += last
                tp = tp - last
            all_tp, all_fp = tp + positives.cumsum(axis=0), fp + negatives.cumsum(axis=0)
            precision_sum += (positives * all_tp / np.maximum(all_tp + all_fp, 1)).sum(axis=0)
            tp, fp, last, last_score = all_tp[-1], all_fp[-1], positives[-1], scores[-1]
            if scores[-1] > threshold:
                caught, false = tp, fp
            elif scores[0] > threshold:
                alerted = np.flatnonzero(scores > threshold)[-1]
                caught, false = all_tp[alerted], all_fp[alerted]
        columns = {"ap": precision_sum, "positives": tp - start[0], "tp": np.maximum(caught - start[0], 0), "fp": np.maximum(false - start[1], 0)}
        yield pd.DataFrame({"resample": np.arange(resamples + 1), **columns})

    parts = ranged.mapInPandas(terms, "resample int, ap double, positives double, tp double, fp double")
    sums = parts.groupBy("resample").agg(*[F.sum(name).alias(name) for name in ("ap", "positives", "tp", "fp")])
    # (1 + 4) tp / ((1 + 4) tp + 4 fn + fp), where fn = positives - tp.
    metrics = {"recall": ("tp", "positives"), "f2": ("5 * tp", "tp + 4 * positives + fp"), "average_precision": ("ap", "positives")}
    return sums.select("resample", *[F.expr(f"coalesce(try_divide({a}, {b}), 0D)").alias(name) for name, (a, b) in metrics.items()])


def compare_models(scored: DataFrame, first: str, second: str, label: str, resamples: int = RESAMPLES) -> DataFrame:
    """Per metric: both models' values and the gap (second minus first), each with the ends of its middle 95%.

    ``scored`` has a score of each model and a label of 0 or 1. Columns are
    named after the score columns.
    """
    equal = scored.groupBy(first, second, F.col(label).alias("label")).agg(F.count("*").alias("rows"))
    groups = reliable_checkpoint(equal.withColumn("seed", F.xxhash64(first, second, "label")))
    measured = [resampled_metrics(groups, name, resamples).select("resample", *[F.col(m).alias(f"{name}_{m}") for m in METRICS]) for name in (first, second)]
    stacked = [F.struct(F.lit(m).alias("metric"), F.col(f"{first}_{m}").alias(first), F.col(f"{second}_{m}").alias(second)) for m in METRICS]
    rows = measured[0].join(measured[1], "resample").select("resample", F.inline(F.array(*stacked))).withColumn("gap", F.col(second) - F.col(first))
    ends = []
    for name in (first, second, "gap"):
        drawn = F.sort_array(F.collect_list(F.when(F.col("resample") > 0, F.col(name))))
        tail = int(resamples * 0.025)
        ends += [
            F.max(F.when(F.col("resample") == 0, F.col(name))).alias(name),
            F.get(drawn, tail).alias(f"{name}_low"),
            F.get(drawn, resamples - 1 - tail).alias(f"{name}_high"),
        ]
    return rows.groupBy("metric").agg(*ends)
