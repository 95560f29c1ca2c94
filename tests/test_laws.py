"""Laws that tie jobs to each other."""

from __future__ import annotations

import math

from kopascore.operators import features as feat
from kopascore.operators import scoring
from kopascore.plans import scoring as plans
from kopascore.sources.tables import read_transactions


def test_version_comparison_agrees_with_production_evaluation(spark, small_dir):
    evaluation = plans.evaluate_production_model(spark, small_dir).first()
    model = plans.production_model(spark, small_dir)
    row = [r for r in plans.compare_model_versions(spark, small_dir).collect() if r.version_id == model.version_id][0]
    for name in ("roc_auc", "precision", "recall", "f1", "accuracy"):
        a, b = getattr(evaluation, name), getattr(row, name)
        assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12), name


def test_contributions_add_up_to_log_odds(spark, small_dir):
    model = plans.production_model(spark, small_dir)
    parts = {}
    for r in plans.score_contributions(spark, small_dir).collect():
        parts.setdefault(r.CustomerId, []).append(r.contribution)
    scored = scoring.score(feat.customer_features(read_transactions(spark, small_dir)), model).collect()
    checked = 0
    for r in scored:
        if r.risk_score is None or not 0.0 < r.risk_score < 1.0:
            continue
        log_odds = math.log(r.risk_score / (1.0 - r.risk_score))
        assert math.isclose(model.intercept + sum(parts[r.CustomerId]), log_odds, rel_tol=1e-6, abs_tol=1e-6)
        checked += 1
    assert checked > 0
