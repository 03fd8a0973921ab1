"""Jobs that score bronze transfers with the stored tree model.

The model table is checked and compiled once per job into a native expression;
scoring is then a projection fused into the scan's code-generated stage, with
no shuffle and no Python worker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions import decisions as D
from paysentry.operators.trees import TreeEnsemble, check_trees, load_ensemble, with_probability
from paysentry.plans.bronze_jobs import bronze
from paysentry.schema import BRONZE_COLUMNS
from paysentry.session import table_path


def model_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored model's node table."""
    return spark.read.parquet(table_path(tables_dir, "model_trees"))


def stored_model(spark: SparkSession, tables_dir: str) -> TreeEnsemble:
    """The stored model, checked and compiled for scoring."""
    return load_ensemble(model_table(spark, tables_dir))


def scored_bronze(spark: SparkSession, tables_dir: str, model: TreeEnsemble | None = None) -> DataFrame:
    """Bronze rows with margin and probability."""
    model = model or stored_model(spark, tables_dir)
    return with_probability(bronze(spark, tables_dir), model)


def score_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin and fraud probability of every transfer under the stored model."""
    return scored_bronze(spark, tables_dir)


def predict_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0/1 prediction of every transfer: probability > 0.5."""
    scored = scored_bronze(spark, tables_dir)
    return scored.select(*BRONZE_COLUMNS, D.predicted_class(F.col("probability")).alias("prediction_isfraud"))


def risky_type_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model probability for TRANSFER and CASH_OUT, 0.0 for every other kind."""
    scored = scored_bronze(spark, tables_dir)
    risky = D.is_risky("type")
    return scored.select(
        *BRONZE_COLUMNS,
        risky.alias("risky"),
        D.gated_probability(F.col("probability"), risky).alias("gated_probability"),
    )


def with_rounded_decision(scored: DataFrame) -> DataFrame:
    """Replace probability by its six-place half-even rounding and add prediction and decision."""
    rounded = D.rounded_probability(F.col("probability"))
    prediction = D.rounded_prediction(rounded)
    return scored.withColumns(
        {"probability": rounded, "prediction": prediction, "decision": D.decision_label(prediction)}
    )


def rounded_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request-path rule on every transfer: round to six places, then compare with 0.5."""
    decided = with_rounded_decision(scored_bronze(spark, tables_dir))
    return decided.select(*BRONZE_COLUMNS, "probability", "prediction", "decision")


def alert_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream-path rule on every transfer: alert when the unrounded probability exceeds 0.5."""
    scored = scored_bronze(spark, tables_dir)
    return scored.select(
        *BRONZE_COLUMNS,
        F.col("probability").alias("prediction_proba"),
        D.alert_flag(F.col("probability")).alias("is_fraud_alert"),
    )


def fraud_decisions(scored: DataFrame) -> DataFrame:
    """Valid rows of risky kinds whose rounded probability exceeds 0.5."""
    rounded = D.rounded_probability(F.col("probability"))
    valid = F.size(D.contract_errors()) == 0
    return scored.where(valid & D.is_risky("type") & (rounded > F.lit(0.5))).withColumn("probability", rounded)


def fraud_decisions_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which bronze transfers are fraud, and how likely, after validation and the type rule."""
    return fraud_decisions(scored_bronze(spark, tables_dir)).select(*BRONZE_COLUMNS, "probability")


def model_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stored tree: size, depth, weight and whether it is well formed."""
    return check_trees(model_table(spark, tables_dir))


def score_quantiles_approx(
    spark: SparkSession, tables_dir: str, levels=(0.5, 0.9, 0.99, 0.999), accuracy: int = 100000
) -> DataFrame:
    """Approximate quantiles of the fraud probability over all transfers."""
    scored = scored_bronze(spark, tables_dir)
    values = scored.agg(F.percentile_approx("probability", list(levels), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in levels]).alias("q"), F.col("v").alias("value"))
    return values.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("value").cast("double"))


def alert_threshold_for_budget(
    spark: SparkSession, tables_dir: str, budget: float = 0.001, accuracy: int = 200000
) -> DataFrame:
    """Threshold alerting about ``budget`` of all transfers, with the exact alert count it gives.

    The threshold is an approximate (1 - budget) quantile computed as a scalar
    subquery; the alert count is an exact second aggregate over the scores.
    """
    scored = scored_bronze(spark, tables_dir)
    threshold = scored.select(F.percentile_approx("probability", F.lit(1.0 - budget), accuracy)).scalar()
    counts = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("probability") > threshold).cast("bigint").alias("alerts"),
    )
    return counts.select(
        F.lit(float(budget)).alias("budget"),
        threshold.cast("double").alias("threshold"),
        F.col("alerts"),
        (F.col("alerts") / F.col("n")).alias("alert_share"),
    )


def decide_table(transfers: DataFrame, model: TreeEnsemble, keep_cols=("txn_id",)) -> DataFrame:
    """Fraud decisions over any table of transfers: kept rows with the rounded probability.

    Rows pass when the seven fields are present with amount > 0, the type is
    exactly risky, and the probability rounded to six places exceeds 0.5.
    """
    from paysentry.schema import MESSAGE_FIELDS

    kept = fraud_decisions(with_probability(transfers, model))
    return kept.select(*keep_cols, *MESSAGE_FIELDS, "probability")


# Reference SQL (DuckDB dialect). SCORED_TRANSFERS_CTE walks every tree of the
# model table for every transfer row, so it follows whatever the table holds;
# it defines ``scored``: the twelve bronze columns, margin and probability.

def scored_cte(source: str = "transfers") -> str:
    """The ``scored`` relation over ``source`` (a table or sub-query with the bronze columns)."""
    return """
WITH RECURSIVE rows_ AS MATERIALIZED (
  SELECT row_number() OVER () AS rid_, * FROM {source}
), feats AS MATERIALIZED (
  SELECT rid_, CAST(step AS DOUBLE) AS step, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest,
         (nb_ + a_) - ob_ AS errorBalanceOrig,
         (od_ + a_) - nd_ AS errorBalanceDest,
         CASE WHEN nb_ <= 0.01 THEN 1.0 ELSE 0.0 END AS is_account_empty,
         CASE WHEN (od_ + a_) - nd_ > 10000 THEN 1.0 ELSE 0.0 END AS is_error_destiny_suspicious
  FROM (
    SELECT *, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a_,
              CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS ob_,
              CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS nb_,
              CASE WHEN isnan(oldbalanceDest) THEN NULL ELSE oldbalanceDest END AS od_,
              CASE WHEN isnan(newbalanceDest) THEN NULL ELSE newbalanceDest END AS nd_
    FROM rows_
  )
), nodes AS (
  SELECT DISTINCT * FROM model_trees
), walk(rid_, tree_id, node_id) AS (
  SELECT f.rid_, t.tree_id, 0 FROM feats f, (SELECT DISTINCT tree_id FROM nodes) t
  UNION ALL
  SELECT w.rid_, w.tree_id,
         CASE WHEN v IS NOT NULL AND NOT isnan(v) AND v <= threshold THEN left_child ELSE right_child END
  FROM (
    SELECT w.rid_, w.tree_id, n.threshold, n.left_child, n.right_child,
           CASE n.feature WHEN 'step' THEN f.step WHEN 'amount' THEN f.amount
                WHEN 'oldbalanceOrg' THEN f.oldbalanceOrg WHEN 'newbalanceOrig' THEN f.newbalanceOrig
                WHEN 'oldbalanceDest' THEN f.oldbalanceDest WHEN 'newbalanceDest' THEN f.newbalanceDest
                WHEN 'errorBalanceOrig' THEN f.errorBalanceOrig WHEN 'errorBalanceDest' THEN f.errorBalanceDest
                WHEN 'is_account_empty' THEN f.is_account_empty
                WHEN 'is_error_destiny_suspicious' THEN f.is_error_destiny_suspicious END AS v
    FROM walk w
    JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id AND n.feature IS NOT NULL
    JOIN feats f ON f.rid_ = w.rid_
  ) w
), margins AS (
  SELECT w.rid_, SUM(n.tree_weight * n.leaf_value) AS margin
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id AND n.feature IS NULL
  GROUP BY w.rid_
), scored AS (
  SELECT r.step, r.type, r.amount, r.nameOrig, r.oldbalanceOrg, r.newbalanceOrig, r.nameDest, r.oldbalanceDest,
         r.newbalanceDest, r.isFraud, r.isFlaggedFraud, r.ds, m.margin, 1 / (1 + exp(-m.margin)) AS probability
  FROM rows_ r JOIN margins m USING (rid_)
)
""".format(source=source)


SCORED_TRANSFERS_CTE = scored_cte()

_BRONZE = (
    "step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest, "
    "isFraud, isFlaggedFraud, ds"
)

SCORE_PROBABILITY_SQL = SCORED_TRANSFERS_CTE + f"SELECT {_BRONZE}, margin, probability FROM scored"

PREDICT_CLASS_SQL = SCORED_TRANSFERS_CTE + (
    f"SELECT {_BRONZE}, CAST(CASE WHEN probability > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction_isfraud FROM scored"
)

RISKY_TYPE_GATE_SQL = SCORED_TRANSFERS_CTE + f"""
SELECT {_BRONZE}, COALESCE(type IN ('TRANSFER', 'CASH_OUT'), false) AS risky,
       CASE WHEN type IN ('TRANSFER', 'CASH_OUT') THEN probability ELSE 0.0 END AS gated_probability
FROM scored
"""

ROUNDED_DECISION_SQL = SCORED_TRANSFERS_CTE + f"""
SELECT {_BRONZE}, round_even(probability, 6) AS probability,
       CAST(CASE WHEN round_even(probability, 6) > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction,
       CASE WHEN round_even(probability, 6) > 0.5 THEN 'FRAUD' ELSE 'NOT FRAUD' END AS decision
FROM scored
"""

ALERT_FLAG_SQL = SCORED_TRANSFERS_CTE + (
    f"SELECT {_BRONZE}, probability AS prediction_proba, probability > 0.5 AS is_fraud_alert FROM scored"
)

FRAUD_DECISIONS_BATCH_SQL = SCORED_TRANSFERS_CTE + f"""
SELECT {_BRONZE}, round_even(probability, 6) AS probability
FROM scored
WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount) AND amount > 0
  AND oldbalanceOrg IS NOT NULL AND newbalanceOrig IS NOT NULL AND oldbalanceDest IS NOT NULL
  AND newbalanceDest IS NOT NULL AND type IN ('TRANSFER', 'CASH_OUT') AND round_even(probability, 6) > 0.5
"""
