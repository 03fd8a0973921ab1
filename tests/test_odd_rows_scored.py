"""Odd rows (NULLs, NaN, repeats, odd type text) through every model path, with the clean model."""

import os
import shutil

import pytest

from paysentry.plans import daily_batch as D
from paysentry.plans import metric_jobs as M
from paysentry.plans import request_jobs as R
from paysentry.plans import risk_signals as RS
from paysentry.plans import scoring_jobs as S
from paysentry.plans import stream_jobs as J

from test_reference_sql import duck, rows_of

CASES = [
    (S.score_probability, S.SCORE_PROBABILITY_SQL),
    (S.risky_type_gate, S.RISKY_TYPE_GATE_SQL),
    (S.rounded_decision, S.ROUNDED_DECISION_SQL),
    (S.fraud_decisions_batch, S.FRAUD_DECISIONS_BATCH_SQL),
    (M.confusion_matrix, M.CONFUSION_MATRIX_SQL),
    (M.average_precision, M.AVERAGE_PRECISION_SQL),
    (M.threshold_curves, M.THRESHOLD_CURVES_SQL),
    (M.roc_auc, M.ROC_AUC_SQL),
    (M.classification_summary, M.CLASSIFICATION_SUMMARY_SQL),
    (M.gated_metrics, M.GATED_METRICS_SQL),
    (M.daily_model_metrics, M.DAILY_MODEL_METRICS_SQL),
    (D.daily_alert_rate, D.DAILY_ALERT_RATE_SQL),
    (D.top_alerted_receivers, D.TOP_ALERTED_RECEIVERS_SQL),
    (RS.mule_chains_job, RS.MULE_CHAINS_SQL),
]


@pytest.fixture(scope="module")
def mixed(data_root, tmp_path_factory):
    """The odd tables with the clean model beside them."""
    folder = tmp_path_factory.mktemp("odd-with-model")
    for name in ("transfers", "transfer_messages", "decision_requests"):
        shutil.copy(os.path.join(data_root, "odd", f"{name}.parquet"), folder / f"{name}.parquet")
    shutil.copy(os.path.join(data_root, "sf0.001", "model_trees.parquet"), folder / "model_trees.parquet")
    return str(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_model_jobs_on_odd_rows(spark, mixed, job, sql):
    assert rows_of(job(spark, mixed).collect()) == rows_of(duck(mixed, sql))


def test_decisions_and_streams_on_odd_rows(spark, mixed, tmp_path):
    decisions = R.decision_table(spark, mixed, out_dir=str(tmp_path / "validated")).collect()
    valid = R.validate(R.read_requests(spark, mixed)).where("valid").count()
    assert len(decisions) == valid
    alerts = J.stream_alerts(spark, mixed, work_dir=str(tmp_path / "stream")).count()
    assert alerts == J.split_alerts(spark, mixed).where("side = 'alert'").count()
