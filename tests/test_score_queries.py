"""Jobs over logged scores against their reference SQL."""

import pytest

from candela.plans import scores
from tests.oracle import assert_same, duck

CASES = [
    (scores.threshold_signal, scores.THRESHOLD_SIGNAL_SQL),
    (scores.confusion_matrix, scores.CONFUSION_MATRIX_SQL),
    (scores.classification_metrics, scores.CLASSIFICATION_METRICS_SQL),
    (scores.roc_auc, scores.ROC_AUC_SQL),
    (scores.trading_proxy, scores.TRADING_PROXY_SQL),
    (scores.daily_hit_rate, scores.DAILY_HIT_RATE_SQL),
    (scores.mean_fold_hit_rate, scores.MEAN_FOLD_HIT_RATE_SQL),
    (scores.per_symbol_signal_summary, scores.PER_SYMBOL_SIGNAL_SUMMARY_SQL),
    (scores.strategy_drawdown, scores.STRATEGY_DRAWDOWN_SQL),
    (scores.report, scores.METRICS_REPORT_SQL),
    (scores.metrics_report, scores.METRICS_REPORT_SQL),
    (scores.score_log_duplicates, scores.SCORE_LOG_DUPLICATES_SQL),
    (scores.predictions_export, scores.PREDICTIONS_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_approx_auc_close_to_exact(spark, sf001):
    exact = {r.run_id: r.roc_auc for r in scores.roc_auc(spark, sf001).collect()}
    approx = {r.run_id: r.roc_auc for r in scores.approx_roc_auc(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert (v is None) == (approx[k] is None)
        if v is not None:
            assert abs(v - approx[k]) <= 0.01
