"""Scoring, metrics and request validation."""

from __future__ import annotations

import json
import math

import pytest

from kopascore.operators import scoring
from kopascore.operators.features import FEATURES
from kopascore.plans.scoring import VALIDATE_REQUESTS_COLUMNS, validate_requests
from kopascore.sources import requests as req


def test_margin_zero_scores_half_and_low_band(spark):
    model = scoring.LogisticModel(0.0, tuple(scoring.Term(f, 0.0, 1.0, 1.0) for f in FEATURES))
    df = spark.createDataFrame([(0, 0.0, 0.0, 0.0, 0)], ", ".join(
        f"{f} {'bigint' if f in ('Transaction_Count', 'RecencyDays') else 'double'}" for f in FEATURES))
    row = scoring.score(df, model).first()
    assert (row.risk_score, row.is_high_risk, row.risk_band) == (0.5, False, "LOW RISK")
    extreme = scoring.LogisticModel(-900.0, model.terms)
    assert scoring.score(df, extreme).first().risk_score == 0.0


# Request bodies below are made up for the test.
BODIES = {
    1: ('{"CustomerId": "C1", "Transaction_Count": "3", "Total_Amount": 10, "Average_Amount": "3.3",'
        ' "Std_Amount": 0.5, "RecencyDays": 3.0}', []),
    2: ('{"CustomerId": "C2", "Transaction_Count": 3.5, "Total_Amount": 1, "Average_Amount": 1,'
        ' "Std_Amount": 1, "RecencyDays": -1}', ["RecencyDays", "Transaction_Count"]),
    3: ('{"CustomerId": 7, "Transaction_Count": true, "Total_Amount": NaN, "Average_Amount": "1e999",'
        ' "Std_Amount": -2, "RecencyDays": " 4 "}', ["Average_Amount", "CustomerId", "Std_Amount",
                                                    "Total_Amount", "Transaction_Count"]),
    4: ('{"CustomerId": "C4", "Transaction_Count": 1', ["body"]),
    5: (None, ["body"]),
    6: ("[1, 2]", ["body"]),
    7: ('{"CountryCode": 254, "PricingStrategy": 2}', ["Average_Amount", "CustomerId", "RecencyDays",
                                                      "Std_Amount", "Total_Amount", "Transaction_Count"]),
    8: ('{"CustomerId": "x: NaN, y", "Transaction_Count": 1, "Total_Amount": -5, "Average_Amount": -5,'
        ' "Std_Amount": 0, "RecencyDays": 0, "note": "Infinity"}', []),
}


def test_validation_rules(spark):
    rows = [(rid, None, body) for rid, (body, _) in BODIES.items()]
    df = spark.createDataFrame(rows, "request_id bigint, received_at timestamp_ntz, body string")
    got = {r.request_id: r for r in req.validate_bodies(df).collect()}
    for rid, (_, errors) in BODIES.items():
        assert got[rid].errors == errors, rid
    assert got[1].Transaction_Count == 3 and got[1].RecencyDays == 3 and got[1].Average_Amount == 3.3
    assert got[8].CustomerId == "x: NaN, y"
    assert got[2].Transaction_Count is None and got[2].Total_Amount == 1.0


def _python_errors(body):
    """Brute-force validator in plain Python, for comparison."""
    if body is None:
        return ["body"]
    try:
        obj = json.loads(body, parse_constant=lambda t: float(t))
    except ValueError:
        return ["body"]
    if not isinstance(obj, dict):
        return ["body"]
    errors = []
    for name in req.FIELDS:
        v = obj.get(name)
        ok = False
        if name == "CustomerId":
            ok = isinstance(v, str)
        elif isinstance(v, bool) or v is None:
            ok = False
        elif name in req.INTEGER_FIELDS:
            if isinstance(v, int):
                ok = v >= 0
            elif isinstance(v, float):
                ok = math.isfinite(v) and v == int(v) and v >= 0
            elif isinstance(v, str):
                t = v.strip()
                ok = bool(t) and t.lstrip("+-").isdigit() and t.lstrip("+-").isascii() and int(t) >= 0
        else:
            x = None
            if isinstance(v, (int, float)):
                x = float(v)
            elif isinstance(v, str):
                import re
                t = v.strip()
                if re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", t):
                    x = float(t)
            ok = x is not None and math.isfinite(x) and (name != "Std_Amount" or x >= 0)
        if not ok:
            errors.append(name)
    return sorted(errors)


def test_validation_matches_brute_force_on_table(spark, odd_dir):
    got = validate_requests(spark, odd_dir).collect()
    raw = {}
    for r in spark.read.parquet(f"{odd_dir}/score_requests.parquet").collect():
        key = (r.received_at, r.body is None, r.body or "")
        if r.request_id not in raw or key < raw[r.request_id][0]:
            raw[r.request_id] = (key, r.body)
    assert len(got) == len(raw)
    mismatched = [r.request_id for r in got if r.errors != _python_errors(raw[r.request_id][1])]
    assert not mismatched, mismatched[:10]
    assert [c for c in VALIDATE_REQUESTS_COLUMNS] == list(got[0].asDict().keys())


@pytest.mark.parametrize("n", [1])
def test_model_report_rows(spark, small_dir, n):
    from kopascore.plans.scoring import production_model_report

    rows = production_model_report(spark, small_dir).collect()
    assert len(rows) == 5
    for r in rows:
        assert math.isclose(r.weight_per_unit, r.weight / r.scale) and math.isclose(r.odds_ratio, math.exp(r.weight))


def test_versions_are_listed_without_labels(spark, small_dir, tmp_path):
    from kopascore.plans.scoring import compare_model_versions

    for name in ("transactions", "risk_labels", "model_versions", "model_terms"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        (table.limit(0) if name == "risk_labels" else table).write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = compare_model_versions(spark, str(tmp_path)).collect()
    assert len(rows) == table.select("version_id").distinct().count()
    assert {(r.roc_auc, r.precision, r.recall, r.f1, r.accuracy) for r in rows} == {(None, 0.0, 0.0, 0.0, None)}
