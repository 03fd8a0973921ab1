"""Classifier metrics computed as distributed aggregates over scored tables.

Counting metrics (confusion matrix, recall, F-beta, weighted summary, log
loss) are one aggregation with a map-side partial step.

Ranking metrics (average precision, ROC AUC, threshold curves) need, for each
distinct score, the number of positives and negatives scoring at least that
high. A single ordered window would run in one task, so the distinct scores
are dealt out in descending ranges; running sums are taken per range in
parallel and offset by the totals of the higher ranges, a table of at most
(groups + ranges) rows. The result is exact: the ranges only decide where work
is split, not what is counted. Their number is that of the session's shuffle
partitions, fewer where adaptive execution merges small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.session import reliable_checkpoint


def _zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when den is 0."""
    return _zero_if_null(F.try_divide(num.cast("double"), den.cast("double")))


def evaluation_rows(df: DataFrame, label: str = "isFraud") -> DataFrame:
    """Rows whose label is 0 or 1; repeated rows count each time."""
    return df.where(F.col(label).isin(0, 1))


def confusion_counts(df: DataFrame, label: str, predicted: Column, group_cols=()) -> DataFrame:
    """tn, fp, fn, tp of ``predicted`` (0/1 column) against ``label``, per group."""
    lab = F.col(label)
    aggs = [
        F.count_if((lab == 0) & (predicted == 0)).cast("bigint").alias("tn"),
        F.count_if((lab == 0) & (predicted == 1)).cast("bigint").alias("fp"),
        F.count_if((lab == 1) & (predicted == 0)).cast("bigint").alias("fn"),
        F.count_if((lab == 1) & (predicted == 1)).cast("bigint").alias("tp"),
    ]
    return df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)


def recall_col() -> Column:
    return ratio(F.col("tp"), F.col("tp") + F.col("fn"))


def fbeta_col(beta: float = 2.0) -> Column:
    b2 = beta * beta
    tp, fn, fp = F.col("tp"), F.col("fn"), F.col("fp")
    return ratio((1 + b2) * tp, (1 + b2) * tp + b2 * fn + fp)


def confusion_cells(counts: DataFrame) -> DataFrame:
    """Four rows (actual, predicted, rows) from a one-row tn/fp/fn/tp table."""
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("rows")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("rows")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("rows")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("rows")),
    )
    return counts.select(F.inline(cells))


def classification_summary(df: DataFrame, label: str, predicted: Column, probability: Column) -> DataFrame:
    """Accuracy, support-weighted precision/recall/F1 and log loss, one row."""
    lab = F.col(label)
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((lab == 0) & (predicted == 0)).alias("tn"),
        F.count_if((lab == 0) & (predicted == 1)).alias("fp"),
        F.count_if((lab == 1) & (predicted == 0)).alias("fn"),
        F.count_if((lab == 1) & (predicted == 1)).alias("tp"),
        F.avg(F.when(lab == 1, -F.log(probability)).otherwise(-F.log(F.lit(1.0) - probability))).alias("log_loss"),
    )
    tn, fp, fn, tp, rows = (F.col(c) for c in ("tn", "fp", "fn", "tp", "rows"))
    support0, support1 = tn + fp, fn + tp
    p0, p1 = ratio(tn, tn + fn), ratio(tp, tp + fp)
    r0, r1 = ratio(tn, support0), ratio(tp, support1)
    f0 = ratio(2 * p0 * r0, p0 + r0)
    f1 = ratio(2 * p1 * r1, p1 + r1)

    def weighted(a: Column, b: Column) -> Column:
        return ratio(a * support0 + b * support1, rows)

    return stats.select(
        F.col("rows").cast("bigint").alias("rows"),
        ratio(tp + tn, rows).alias("accuracy"),
        weighted(p0, p1).alias("precision_weighted"),
        weighted(r0, r1).alias("recall_weighted"),
        weighted(f0, f1).alias("f1_weighted"),
        F.col("log_loss").cast("double").alias("log_loss"),
    )


def ranked_counts(df: DataFrame, score: str, label: str, group_cols=(), ranges: int | None = None) -> DataFrame:
    """Per group and distinct score: pos, neg, and cum_pos / cum_neg at scores >= it.

    Also carries the group totals ``P`` and ``N``.
    """
    group_cols = list(group_cols)
    lab = F.col(label)
    per_score = df.groupBy(*group_cols, score).agg(
        F.count_if(lab == 1).cast("bigint").alias("pos"),
        F.count_if(lab == 0).cast("bigint").alias("neg"),
    )
    order = [*group_cols, F.col(score).desc()]
    ranged = per_score.repartitionByRange(ranges, *order) if ranges else per_score.repartitionByRange(*order)
    # Partitions are numbered in that order. The numbers are written with the rows, so
    # that running sums and totals see the same ranges.
    keyed = reliable_checkpoint(ranged.withColumn("_range", F.spark_partition_id()))

    inner = Window.partitionBy(*group_cols, "_range").orderBy(F.col(score).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = keyed.withColumns({"_lpos": F.sum("pos").over(inner), "_lneg": F.sum("neg").over(inner)})

    # Totals per range: at most (groups + ranges) rows, so the offset window is small.
    totals = keyed.groupBy(*group_cols, "_range").agg(F.sum("pos").alias("_rpos"), F.sum("neg").alias("_rneg"))
    higher = Window.partitionBy(*group_cols).orderBy("_range")
    whole = Window.partitionBy(*group_cols)
    offsets = totals.select(
        *group_cols,
        "_range",
        (F.sum("_rpos").over(higher) - F.col("_rpos")).alias("_opos"),
        (F.sum("_rneg").over(higher) - F.col("_rneg")).alias("_oneg"),
        F.sum("_rpos").over(whole).cast("bigint").alias("P"),
        F.sum("_rneg").over(whole).cast("bigint").alias("N"),
    )
    joined = local.join(offsets, [*group_cols, "_range"])
    return joined.select(
        *group_cols,
        F.col(score),
        "pos",
        "neg",
        (F.col("_opos") + F.col("_lpos")).cast("bigint").alias("cum_pos"),
        (F.col("_oneg") + F.col("_lneg")).cast("bigint").alias("cum_neg"),
        "P",
        "N",
    )


def average_precision(ranked: DataFrame, group_cols=()) -> DataFrame:
    """Step-wise average precision per group: sum over distinct scores of pos * precision / P."""
    # As doubles: the product of two counts can exceed a BIGINT.
    term = F.col("pos").cast("double") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    aggs = [F.first("P").alias("positives"), F.sum(term).alias("_s")]
    agg = ranked.groupBy(*group_cols).agg(*aggs) if group_cols else ranked.agg(*aggs)
    return agg.select(*group_cols, "positives", ratio(F.col("_s"), F.col("positives")).alias("average_precision"))


def ranked_summary(ranked: DataFrame, score: str, group_cols=(), threshold: float = 0.5) -> DataFrame:
    """Confusion counts at ``score > threshold`` and average precision, from one pass over ranked rows."""
    above = F.col(score) > F.lit(threshold)
    # As doubles: the product of two counts can exceed a BIGINT.
    term = F.col("pos").cast("double") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    aggs = [
        total(F.when(~above, F.col("neg"))).alias("tn"),
        total(F.when(above, F.col("neg"))).alias("fp"),
        total(F.when(~above, F.col("pos"))).alias("fn"),
        total(F.when(above, F.col("pos"))).alias("tp"),
        F.sum(term).alias("_s"),
    ]
    agg = ranked.groupBy(*group_cols).agg(*aggs) if group_cols else ranked.agg(*aggs)
    positives = F.col("fn") + F.col("tp")
    return agg.select(
        *group_cols,
        "tn",
        "fp",
        "fn",
        "tp",
        positives.alias("positives"),
        ratio(F.col("_s"), positives).alias("average_precision"),
    )


def roc_auc(ranked: DataFrame) -> DataFrame:
    """Probability that a positive outscores a negative, ties counting one half; NULL without both classes."""
    term = F.col("neg").cast("double") * (F.col("cum_pos") - F.col("pos") / F.lit(2.0))
    agg = ranked.agg(F.first("P").alias("P"), F.first("N").alias("N"), F.sum(term).alias("_s"))
    return agg.select(
        F.coalesce(F.col("P"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("N"), F.lit(0)).cast("bigint").alias("negatives"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_s") / (F.col("P").cast("double") * F.col("N"))).alias("roc_auc"),
    )


def threshold_curves(ranked: DataFrame, score: str) -> DataFrame:
    """Precision, recall and false-positive rate at every distinct score."""
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    fn, tn = F.col("P") - tp, F.col("N") - fp
    return ranked.select(
        F.col(score).alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        fn.cast("bigint").alias("fn"),
        tn.cast("bigint").alias("tn"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, F.col("P")).alias("recall"),
        ratio(fp, F.col("N")).alias("fpr"),
    )
