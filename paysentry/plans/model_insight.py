"""What the stored model does and how far to trust it: reasons for alerts, input drift, true fraud rates."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions import decisions as D
from paysentry.functions.messages import with_decoded
from paysentry.operators import attribution, boosting, calibration
from paysentry.operators.split_shares import shares_left
from paysentry.operators.trees import with_probability
from paysentry.plans.bronze_jobs import bronze, first_of_last_days
from paysentry.plans.request_jobs import validate_requests
from paysentry.plans.scoring_jobs import SCORED_TRANSFERS_CTE, scored_bronze, stored_model
from paysentry.plans.stream_jobs import topic_records
from paysentry.schema import BRONZE_COLUMNS, MODEL_FEATURES

log = logging.getLogger(__name__)


def alert_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alerted transfer with how far each model feature moved its margin from that of the average transfer."""
    transfers, model = bronze(spark, tables_dir), stored_model(spark, tables_dir)
    counts = attribution.rows_per_leaf(transfers, model)
    alerts = with_probability(transfers, model).where(D.alert_flag(F.col("probability")))
    effects = [f"effect_{name}" for name in MODEL_FEATURES]
    return attribution.with_effects(alerts, model, counts).select(*BRONZE_COLUMNS, "margin", "base", *effects)


def input_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split point of the model: the share of training rows, stream records and scored requests on its left.

    A large gap shows a feature that the serving paths feed differently from
    what the model was trained on.
    """
    requests = validate_requests(spark, tables_dir).where(F.col("valid") & D.is_risky("type"))
    sources = {
        "training": boosting.training_rows(bronze(spark, tables_dir)),
        "stream": with_decoded(topic_records(spark, tables_dir).select("value")),
        "requests": requests,
    }
    gaps = [F.abs(F.col(f"{name}_left") - F.col("training_left")) for name in ("stream", "requests")]
    return shares_left(sources, stored_model(spark, tables_dir)).withColumn("gap", F.greatest(*gaps))


def rates_by_drop(calibrated: DataFrame) -> DataFrame:
    """Per drop, the mean calibrated probability beside the fraud rate among its labelled rows."""
    return calibrated.groupBy("ds").agg(
        F.avg("calibrated").alias("expected"), F.avg(F.when(F.col("isFraud").isin(0, 1), F.col("isFraud"))).alias("observed")
    )


def calibrated_probabilities(spark: SparkSession, tables_dir: str, later_days: int = 7) -> DataFrame:
    """The latest drops with the fraud rate that their model scores had in earlier drops.

    Logs expected and observed rate of each of these drops.
    """
    scored = scored_bronze(spark, tables_dir)
    first_day = F.lit(first_of_last_days(scored, later_days))
    earlier = scored.where((F.col("ds") < first_day) & F.col("isFraud").isin(0, 1))
    steps = calibration.fit_steps(earlier, "margin", "isFraud")
    later = scored.where(F.col("ds") >= first_day).withColumn("calibrated", calibration.calibrated(F.col("margin"), steps))
    for row in rates_by_drop(later).orderBy("ds").collect():
        log.info("drop %s: expected fraud rate %s, observed %s", row["ds"], row["expected"], row["observed"])
    return later.select(*BRONZE_COLUMNS, "probability", "calibrated")


# Reference SQL (DuckDB dialect). ``walk`` holds every node on every row's path.
ALERT_EXPLANATIONS_SQL = (
    SCORED_TRANSFERS_CTE.rstrip()
    + """, ends AS (
  SELECT w.rid_, w.tree_id, n.leaf_value FROM walk w JOIN nodes n USING (tree_id, node_id) WHERE n.feature IS NULL
), valued AS (
  SELECT w.tree_id, w.node_id, AVG(e.leaf_value) AS value FROM walk w JOIN ends e USING (rid_, tree_id) GROUP BY ALL
), steps AS (
  SELECT w.rid_, n.feature, n.tree_weight * (child.value - here.value) AS effect
  FROM walk w
  JOIN nodes n USING (tree_id, node_id)
  JOIN walk c ON c.rid_ = w.rid_ AND c.tree_id = w.tree_id AND c.node_id IN (n.left_child, n.right_child)
  JOIN valued here ON here.tree_id = w.tree_id AND here.node_id = w.node_id
  JOIN valued child ON child.tree_id = c.tree_id AND child.node_id = c.node_id
), effects AS (
  SELECT rid_, """
    + ", ".join(f"SUM(effect) FILTER (WHERE feature = '{name}') AS effect_{name}" for name in MODEL_FEATURES)
    + """
  FROM steps GROUP BY rid_
)
SELECT r.* EXCLUDE (rid_), m.margin,
       (SELECT SUM(tree_weight * value) FROM valued JOIN nodes USING (tree_id, node_id) WHERE node_id = 0) AS base, """
    + ", ".join(f"COALESCE(effect_{name}, 0.0)" for name in MODEL_FEATURES)
    + """
FROM rows_ r JOIN margins m USING (rid_) LEFT JOIN effects e USING (rid_)
WHERE 1 / (1 + exp(-m.margin)) > 0.5
"""
)
