"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from paysentry.plans import account_jobs as A
from paysentry.plans import daily_batch as D
from paysentry.plans import metric_jobs as M
from paysentry.plans import model_insight as I
from paysentry.plans import scoring_jobs as S

MODEL_CASES = [
    ("score_probability", S.score_probability, S.SCORE_PROBABILITY_SQL),
    ("predict_class", S.predict_class, S.PREDICT_CLASS_SQL),
    ("risky_type_gate", S.risky_type_gate, S.RISKY_TYPE_GATE_SQL),
    ("rounded_decision", S.rounded_decision, S.ROUNDED_DECISION_SQL),
    ("alert_flag", S.alert_flag, S.ALERT_FLAG_SQL),
    ("fraud_decisions_batch", S.fraud_decisions_batch, S.FRAUD_DECISIONS_BATCH_SQL),
    ("confusion_matrix", M.confusion_matrix, M.CONFUSION_MATRIX_SQL),
    ("recall_score", M.recall_score, M.RECALL_SCORE_SQL),
    ("f2_score", M.f2_score, M.F2_SCORE_SQL),
    ("average_precision", M.average_precision, M.AVERAGE_PRECISION_SQL),
    ("threshold_curves", M.threshold_curves, M.THRESHOLD_CURVES_SQL),
    ("roc_auc", M.roc_auc, M.ROC_AUC_SQL),
    ("classification_summary", M.classification_summary, M.CLASSIFICATION_SUMMARY_SQL),
    ("gated_metrics", M.gated_metrics, M.GATED_METRICS_SQL),
    ("daily_model_metrics", M.daily_model_metrics, M.DAILY_MODEL_METRICS_SQL),
    ("score_drift", M.score_drift_job, M.SCORE_DRIFT_SQL),
    ("daily_alert_rate", D.daily_alert_rate, D.DAILY_ALERT_RATE_SQL),
    ("top_alerted_receivers", D.top_alerted_receivers, D.TOP_ALERTED_RECEIVERS_SQL),
    ("alert_explanations", I.alert_explanations, I.ALERT_EXPLANATIONS_SQL),
    ("account_rings", A.account_rings, A.ACCOUNT_RINGS_SQL),
]


def canon(value):
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(rows):
    return sorted((tuple(canon(v) for v in r) for r in rows), key=repr)


def duck(tables, sql):
    con = duckdb.connect()
    for name in ("transfers", "model_trees", "decision_requests", "transfer_messages"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables, name)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name,job,sql", MODEL_CASES, ids=[c[0] for c in MODEL_CASES])
def test_model_job_matches_sql(spark, data_root, name, job, sql):
    tables = os.path.join(data_root, "sf0.001")
    assert rows_of(job(spark, tables).collect()) == rows_of(duck(tables, sql)), name
