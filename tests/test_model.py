"""Laws of the model jobs on the small table set, with few trees to keep fits short."""

import math
import os

import numpy as np
import pytest
from leadfunnel.plans import modeling, tuning
from leadfunnel.sources.stages import StageStore

TREES = 8


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def preds(spark, tables):
    return modeling.train_conversion_model(spark, tables, trees=TREES).cache()


def test_feature_importance_shares(spark, tables):
    rows = modeling.feature_importance(spark, tables, trees=TREES).collect()
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9
    ranked = sorted(rows, key=lambda r: r.rank)
    assert [r.rank for r in ranked] == list(range(1, len(rows) + 1))
    assert all(a.importance >= b.importance for a, b in zip(ranked, ranked[1:]))
    assert sum(r.top10 for r in rows) == min(10, len(rows))


def test_partial_dependence(spark, tables):
    cat = modeling.partial_dependence_categorical(spark, tables, trees=TREES).collect()
    assert cat and all(r.q25 <= r.q50 <= r.q75 for r in cat)
    num = modeling.partial_dependence_numeric(spark, tables, trees=TREES).collect()
    per_feature = {}
    for r in num:
        per_feature.setdefault(r.feature, []).append(r)
    for feature, rows in per_feature.items():
        grid = [r.mean_pred for r in rows if r.value is not None]
        overall = [r.mean_pred for r in rows if r.value is None]
        assert len(overall) == 1 and abs(overall[0] - sum(grid) / len(grid)) < 1e-9


def test_tuning_prefix_scores(spark, tables):
    out = tuning.tune_conversion_model(spark, tables, trees=[1, 2, 4], folds=3, iteration="test").collect()
    assert {(r.trees, r.metric) for r in out} == {(t, m) for t in (1, 2, 4) for m in ("accuracy", "sens", "spec", "roc_auc")}
    assert all(r.mean is None or 0.0 <= r.mean <= 1.0 for r in out)
    assert len({r.trees for r in out if r.best}) == 1


def test_new_cohort_scores_are_rounded(spark, tables):
    rows = modeling.score_new_cohort(spark, tables, trees=TREES).collect()
    assert rows and all(r.lead_probability == round(r.lead_probability, 4) for r in rows)


def test_compare_model_iterations_ranks_and_csv(spark, tables, tmp_path):
    rows = modeling.compare_model_iterations(spark, tables, trees=TREES).collect()
    models = {r.model for r in rows}
    assert models == {"counts", "binary", "any_activity", "base"}
    assert {(r.model, r.metric) for r in rows} == {(m, k) for m in models for k in ("accuracy", "sens", "spec", "roc_auc")}
    for r in rows:
        greater = [o for o in rows if o.metric == r.metric and o.estimate > r.estimate]
        assert r.rank == 1 + len(greater)
    manifest = str(tmp_path / "models.csv")
    with open(manifest, "w") as f:
        f.write("number,model\n1,base\n2,counts\n3,\n")
    listed = modeling.compare_listed_models(spark, tables, manifest)
    assert {r.model for r in listed.collect()} == {"base", "counts"} and max(r["rank"] for r in listed.collect()) <= 2
    # Only the listed models' folders are read.
    assert "dynamicpruning" in listed._jdf.queryExecution().executedPlan().toString()
    csv = spark.read.option("header", True).csv(
        StageStore.for_inputs(spark, tables).current("runs/variants/metrics_csv"))
    assert csv.columns == ["model", "accuracy", "sens", "spec", "roc_auc"] and csv.count() == 4


def test_backtest_counts_agree_with_its_estimates(spark, tables):
    rows = modeling.backtest_new_cohort(spark, tables, TREES).collect()
    assert len(rows) == 8
    for data in ("test", "new"):
        part = {r.metric: r for r in rows if r.data == data}
        n, positives = part["accuracy"].n, part["accuracy"].positives
        assert {(r.n, r.positives) for r in part.values()} == {(n, positives)}
        right = (part["sens"].estimate or 0) * positives + (part["spec"].estimate or 0) * (n - positives)
        assert n == 0 or part["accuracy"].estimate * n == pytest.approx(right)


def test_small_tuning_keeps_one_best_candidate(spark, tables):
    rows = tuning.tune_conversion_model_small(spark, tables, trees=[1, 2]).collect()
    assert len(rows) == 8 and len({r.trees for r in rows if r.best}) == 1
    assert all(0 <= r["mean"] <= 1 for r in rows)
