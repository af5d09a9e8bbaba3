"""The audit's quarantine and the drift of features."""

import os

import pandas as pd
import pytest

from leadfunnel.plans.audit import source_audit
from leadfunnel.plans.features import feature_drift
from leadfunnel.plans.study import SCORING, Study
from leadfunnel.sources.stages import StageStore


def test_failing_rows_are_set_aside(spark, data_root):
    tables = os.path.join(data_root, "odd")
    found = {(r["finding"], r["subject"]): r["failed"] for r in source_audit(spark, tables).collect()}
    stored = StageStore.for_inputs(spark, tables).load("audit/quarantine").groupBy("finding", "subject").count().collect()
    assert {(r["finding"], r["subject"]): r["count"] for r in stored} == {k: n for k, n in found.items() if n}
    assert len(found) == 15 and sum(found.values()) > 0


def test_rows_are_tested_once_for_both_results(spark, data_root):
    tables = os.path.join(data_root, "odd")
    found = {(r["finding"], r["subject"]): r["rows"] for r in source_audit(spark, tables).collect()}
    tested = StageStore.for_inputs(spark, tables).load("audit/tested").groupBy("finding", "subject").sum("n").collect()
    assert {(r["finding"], r["subject"]): r["sum(n)"] for r in tested} == {k: n for k, n in found.items() if n}


def test_drift_equals_a_plain_count(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    study = Study(spark, tables)
    old = study.feature_table("counts").toPandas()
    new = Study(spark, tables, SCORING).feature_table("counts", study.kept_levels()).toPandas()
    found = feature_drift(spark, tables).collect()
    assert len(found) == 43 and len(old) and len(new)
    for r in found:
        a, b = (t[r["feature"]].astype(object).where(t[r["feature"]].notna(), "missing") for t in (old, new))
        shares = pd.concat([a.value_counts(normalize=True), b.value_counts(normalize=True)], axis=1).fillna(0)
        assert r["shift"] == pytest.approx((shares.iloc[:, 0] - shares.iloc[:, 1]).abs().sum() / 2)
        assert r["missing_old"] == pytest.approx((a == "missing").mean()) and r["missing_new"] == pytest.approx((b == "missing").mean())
        assert r["unseen"] == (~b.isin(set(a))).sum()
