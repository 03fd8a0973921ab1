"""Quality of the stored model over the labelled bronze table.

Evaluation rows are the bronze rows labelled 0 or 1, repeated rows counted
each time, scored by the stored trees; the predicted class is probability >
0.5 and the positive class is 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.functions import decisions as D
from paysentry.operators import metrics as M
from paysentry.plans.scoring_jobs import SCORED_TRANSFERS_CTE as _SCORED
from paysentry.plans.scoring_jobs import scored_bronze


def evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled bronze rows scored by the stored model, with the 0/1 prediction at probability > 0.5."""
    scored = M.evaluation_rows(scored_bronze(spark, tables_dir))
    return scored.withColumn("predicted", D.predicted_class(F.col("probability")))


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.confusion_counts(evaluation(spark, tables_dir), "isFraud", F.col("predicted"))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four rows: counts of actual against predicted class, zero cells included."""
    return M.confusion_cells(_counts(spark, tables_dir))


def recall_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall of the fraud class: tp / (tp + fn), 0.0 without positive labels."""
    return _counts(spark, tables_dir).select("tp", "fn", M.recall_col().alias("recall"))


def f2_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """F-beta with beta 2: 5 tp / (5 tp + 4 fn + fp), 0.0 when the denominator is 0."""
    return _counts(spark, tables_dir).select("tp", "fp", "fn", M.fbeta_col(2.0).alias("f2"))


def _ranked(spark: SparkSession, tables_dir: str, group_cols=()) -> DataFrame:
    return M.ranked_counts(evaluation(spark, tables_dir), "probability", "isFraud", group_cols)


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step-wise average precision of the stored model's probabilities; ties form one step."""
    ap = M.average_precision(_ranked(spark, tables_dir))
    return ap.select(F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"), "average_precision")


def threshold_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and false-positive rate at every distinct probability."""
    return M.threshold_curves(_ranked(spark, tables_dir), "probability")


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve: chance a positive outscores a negative, ties counting one half."""
    return M.roc_auc(_ranked(spark, tables_dir))


def classification_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, support-weighted precision, recall and F1, and log loss of the stored model."""
    ev = evaluation(spark, tables_dir)
    return M.classification_summary(ev, "isFraud", F.col("predicted"), F.col("probability"))


def gated_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion, recall and F2 when validation, the type rule and rounding decide."""
    scored = M.evaluation_rows(scored_bronze(spark, tables_dir))
    rounded = D.rounded_probability(F.col("probability"))
    valid = F.size(D.contract_errors()) == 0
    gated = F.when(valid & D.is_risky("type") & (rounded > F.lit(0.5)), 1).otherwise(0)
    counts = M.confusion_counts(scored, "isFraud", gated)
    return counts.select("tn", "fp", "fn", "tp", M.recall_col().alias("recall"), M.fbeta_col(2.0).alias("f2"))


def daily_model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall, F2 and average precision of the stored model per bronze drop."""
    ranked = M.ranked_counts(evaluation(spark, tables_dir), "probability", "isFraud", ["ds"])
    summary = M.ranked_summary(ranked, "probability", ["ds"])
    return summary.select(
        "ds",
        (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("rows"),
        (F.col("fn") + F.col("tp")).alias("positives"),
        "tp",
        "fp",
        "fn",
        M.recall_col().alias("recall"),
        M.fbeta_col(2.0).alias("f2"),
        "average_precision",
    )


def score_drift(scored: DataFrame, reference_days: int = 7, bins: int = 10, eps: float = 1e-6) -> DataFrame:
    """Population stability index of the probability distribution per drop against the first days.

    Probabilities fall into ``bins`` equal-width bins; the reference share of a
    bin is taken over the ``reference_days`` earliest drops. PSI per drop is
    sum((p - q) * ln(p / q)) with shares floored at ``eps``. Only the first
    aggregation touches rows; everything after it is a (days x bins) table.
    """
    bin_ = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("int")
    counts = scored.groupBy("ds", bin_.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    day_rank = F.dense_rank().over(Window.orderBy("ds"))
    # One row per (day, bin): a small table, so the unpartitioned rank is cheap.
    ranked = counts.withColumn("day_rank", day_rank)
    totals = ranked.groupBy("ds").agg(F.sum("n").alias("rows"))
    ref = ranked.where(F.col("day_rank") <= reference_days).groupBy("bin").agg(F.sum("n").alias("rn"))
    # At most ``bins`` rows: the share of each bin over the whole reference.
    ref_share = ref.select("bin", (F.col("rn") / F.sum("rn").over(Window.partitionBy())).alias("q"))
    grid = totals.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    filled = grid.join(counts, ["ds", "bin"], "left").join(F.broadcast(ref_share), "bin", "left")
    p = F.greatest(F.coalesce(F.col("n"), F.lit(0)) / F.col("rows"), F.lit(eps))
    q = F.greatest(F.coalesce(F.col("q"), F.lit(0.0)), F.lit(eps))
    return filled.groupBy("ds").agg(F.first("rows").alias("rows"), F.sum((p - q) * F.log(p / q)).alias("psi"))


def score_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily drift of the stored model's fraud probability against the first week of drops."""
    return score_drift(scored_bronze(spark, tables_dir))


def evaluate_table(transfers: DataFrame, model, label: str = "isFraud", digits: int | None = 6) -> DataFrame:
    """Ungated evaluation of a model over a labelled transfer table, one row.

    Scores are the probability rounded to ``digits`` places (unrounded when
    None); every row counts, all types, no validation.
    """
    from paysentry.operators.trees import with_probability

    scored = with_probability(transfers, model)
    if digits is not None:
        scored = scored.withColumn("probability", D.rounded_probability(F.col("probability"), digits))
    summary = M.ranked_summary(M.ranked_counts(scored, "probability", label), "probability")
    return summary.select(
        "tn", "fp", "fn", "tp", M.recall_col().alias("recall"), M.fbeta_col(2.0).alias("f2"), "average_precision"
    )


# Reference SQL (DuckDB dialect) over the ``scored`` relation of the stored model.
_EVAL = _SCORED + """
, ev AS (
  SELECT ds, isFraud AS label, probability, CASE WHEN probability > 0.5 THEN 1 ELSE 0 END AS predicted
  FROM scored WHERE isFraud IN (0, 1)
), cm AS (
  SELECT COUNT(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn,
         COUNT(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
         COUNT(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn,
         COUNT(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp
  FROM ev
), per_score AS (
  SELECT probability, COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) FILTER (WHERE label = 0) AS neg
  FROM ev GROUP BY probability
), cum AS (
  SELECT probability, pos, neg,
         SUM(pos) OVER (ORDER BY probability DESC) AS cum_pos,
         SUM(neg) OVER (ORDER BY probability DESC) AS cum_neg,
         SUM(pos) OVER () AS P, SUM(neg) OVER () AS N
  FROM per_score
)
"""

CONFUSION_MATRIX_SQL = _EVAL + """
SELECT 0 AS actual, 0 AS predicted, tn AS rows FROM cm UNION ALL
SELECT 0, 1, fp FROM cm UNION ALL
SELECT 1, 0, fn FROM cm UNION ALL
SELECT 1, 1, tp FROM cm
"""

RECALL_SCORE_SQL = _EVAL + "SELECT tp, fn, COALESCE(tp / NULLIF(tp + fn, 0), 0.0) AS recall FROM cm"

F2_SCORE_SQL = _EVAL + "SELECT tp, fp, fn, COALESCE(5.0 * tp / NULLIF(5 * tp + 4 * fn + fp, 0), 0.0) AS f2 FROM cm"

AVERAGE_PRECISION_SQL = _EVAL + """
SELECT (SELECT COUNT(*) FROM ev WHERE label = 1) AS positives,
       COALESCE((SELECT SUM(pos * cum_pos / (cum_pos + cum_neg)) / NULLIF(MAX(P), 0) FROM cum), 0.0)
         AS average_precision
"""

THRESHOLD_CURVES_SQL = _EVAL + """
SELECT probability AS threshold, cum_pos AS tp, cum_neg AS fp, P - cum_pos AS fn, N - cum_neg AS tn,
       cum_pos / (cum_pos + cum_neg) AS precision,
       COALESCE(cum_pos / NULLIF(P, 0), 0.0) AS recall,
       COALESCE(cum_neg / NULLIF(N, 0), 0.0) AS fpr
FROM cum
"""

ROC_AUC_SQL = _EVAL + """
SELECT (SELECT COUNT(*) FROM ev WHERE label = 1) AS positives,
       (SELECT COUNT(*) FROM ev WHERE label = 0) AS negatives,
       (SELECT CASE WHEN MAX(P) > 0 AND MAX(N) > 0
                    THEN SUM(neg * (cum_pos - pos / 2.0)) / (MAX(P) * MAX(N)) END FROM cum) AS roc_auc
"""

CLASSIFICATION_SUMMARY_SQL = _EVAL + """
, s AS (
  SELECT tn, fp, fn, tp, tn + fp + fn + tp AS n,
         COALESCE(tn / NULLIF(tn + fn, 0), 0.0) AS p0, COALESCE(tp / NULLIF(tp + fp, 0), 0.0) AS p1,
         COALESCE(tn / NULLIF(tn + fp, 0), 0.0) AS r0, COALESCE(tp / NULLIF(tp + fn, 0), 0.0) AS r1
  FROM cm
)
SELECT n AS rows, COALESCE((tp + tn) / NULLIF(n, 0), 0.0) AS accuracy,
       COALESCE((p0 * (tn + fp) + p1 * (fn + tp)) / NULLIF(n, 0), 0.0) AS precision_weighted,
       COALESCE((r0 * (tn + fp) + r1 * (fn + tp)) / NULLIF(n, 0), 0.0) AS recall_weighted,
       COALESCE((COALESCE(2 * p0 * r0 / NULLIF(p0 + r0, 0), 0.0) * (tn + fp)
               + COALESCE(2 * p1 * r1 / NULLIF(p1 + r1, 0), 0.0) * (fn + tp)) / NULLIF(n, 0), 0.0) AS f1_weighted,
       (SELECT AVG(CASE WHEN label = 1 THEN -ln(probability) ELSE -ln(1 - probability) END) FROM ev) AS log_loss
FROM s
"""

GATED_METRICS_SQL = _SCORED + """
, g AS (
  SELECT isFraud AS label,
         CASE WHEN step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount) AND amount > 0
                   AND oldbalanceOrg IS NOT NULL AND newbalanceOrig IS NOT NULL AND oldbalanceDest IS NOT NULL
                   AND newbalanceDest IS NOT NULL AND type IN ('TRANSFER', 'CASH_OUT')
                   AND round_even(probability, 6) > 0.5 THEN 1 ELSE 0 END AS gated
  FROM scored WHERE isFraud IN (0, 1)
), c AS (
  SELECT COUNT(*) FILTER (WHERE label = 0 AND gated = 0) AS tn,
         COUNT(*) FILTER (WHERE label = 0 AND gated = 1) AS fp,
         COUNT(*) FILTER (WHERE label = 1 AND gated = 0) AS fn,
         COUNT(*) FILTER (WHERE label = 1 AND gated = 1) AS tp
  FROM g
)
SELECT tn, fp, fn, tp, COALESCE(tp / NULLIF(tp + fn, 0), 0.0) AS recall,
       COALESCE(5.0 * tp / NULLIF(5 * tp + 4 * fn + fp, 0), 0.0) AS f2
FROM c
"""

DAILY_MODEL_METRICS_SQL = _EVAL + """
, d AS (
  SELECT ds, probability, COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) FILTER (WHERE label = 0) AS neg
  FROM ev GROUP BY ds, probability
), dc AS (
  SELECT ds, probability, pos, neg,
         SUM(pos) OVER (PARTITION BY ds ORDER BY probability DESC) AS cum_pos,
         SUM(neg) OVER (PARTITION BY ds ORDER BY probability DESC) AS cum_neg
  FROM d
), agg AS (
  SELECT ds, SUM(pos + neg) AS rows, SUM(pos) AS positives,
         SUM(pos) FILTER (WHERE probability > 0.5) AS tp,
         SUM(neg) FILTER (WHERE probability > 0.5) AS fp,
         SUM(pos) FILTER (WHERE probability <= 0.5) AS fn,
         SUM(pos * cum_pos / (cum_pos + cum_neg)) AS s
  FROM dc GROUP BY ds
)
SELECT ds, rows, positives, COALESCE(tp, 0) AS tp, COALESCE(fp, 0) AS fp, COALESCE(fn, 0) AS fn,
       COALESCE(COALESCE(tp, 0) / NULLIF(COALESCE(tp, 0) + COALESCE(fn, 0), 0), 0.0) AS recall,
       COALESCE(5.0 * COALESCE(tp, 0) / NULLIF(5 * COALESCE(tp, 0) + 4 * COALESCE(fn, 0) + COALESCE(fp, 0), 0), 0.0)
         AS f2,
       COALESCE(s / NULLIF(positives, 0), 0.0) AS average_precision
FROM agg
"""

SCORE_DRIFT_SQL = _SCORED + """
, counts AS (
  SELECT ds, CAST(least(floor(probability * 10), 9) AS INTEGER) AS bin, COUNT(*) AS n FROM scored GROUP BY ALL
), days AS (
  SELECT ds, dense_rank() OVER (ORDER BY ds) AS day_rank, SUM(n) AS rows FROM counts GROUP BY ds
), ref AS (
  SELECT bin, SUM(n) / (SELECT SUM(c.n) FROM counts c JOIN days d USING (ds) WHERE d.day_rank <= 7) AS q
  FROM counts JOIN days USING (ds) WHERE day_rank <= 7 GROUP BY bin
), grid AS (
  SELECT d.ds, d.rows, b.bin FROM days d, range(10) b(bin)
)
SELECT g.ds, g.rows,
       SUM((greatest(COALESCE(c.n, 0) / g.rows, 1e-6) - greatest(COALESCE(r.q, 0.0), 1e-6))
           * ln(greatest(COALESCE(c.n, 0) / g.rows, 1e-6) / greatest(COALESCE(r.q, 0.0), 1e-6))) AS psi
FROM grid g LEFT JOIN counts c ON c.ds = g.ds AND c.bin = g.bin LEFT JOIN ref r ON r.bin = g.bin
GROUP BY g.ds, g.rows
"""
