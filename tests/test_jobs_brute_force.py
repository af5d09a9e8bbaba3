"""Jobs whose result has no SQL statement, checked against plain pandas and numpy on the same rows.

The inputs are the study's intermediate tables (spine, profile, features and
events), which the SQL comparisons already cover; each job's own arithmetic is
redone here from scratch: set counts, exact distinct counts and quantiles, test
statistics with p-values from numerically integrated densities, and a logistic
fit by iteratively reweighted least squares.
"""

import math
import os

import numpy as np
import pandas as pd
import pytest

from leadfunnel import presets
from leadfunnel.operators import splits
from leadfunnel.plans import modeling, profiling
from leadfunnel.plans.study import Study

SCALES = ["sf0.01", "odd"]


def _integrate(f, lo, hi, steps=20000):
    """Simpson's rule over [lo, hi]."""
    if hi <= lo:
        return 0.0
    x = np.linspace(lo, hi, steps + 1)
    y = f(x)
    h = (hi - lo) / steps
    return float(h / 3 * (y[0] + y[-1] + 4 * y[1:-1:2].sum() + 2 * y[2:-1:2].sum()))


def t_two_sided(t, df):
    c = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)

    def density(x):
        return np.exp(c - (df + 1) / 2 * np.log1p(x * x / df))

    return min(1.0, max(0.0, 1.0 - 2.0 * _integrate(density, 0.0, abs(t))))


def f_two_sided(f, d1, d2):
    c = (math.lgamma((d1 + d2) / 2) - math.lgamma(d1 / 2) - math.lgamma(d2 / 2) + d1 / 2 * math.log(d1 / d2))

    def density(x):
        x = np.maximum(x, 1e-300)
        return np.exp(c + (d1 / 2 - 1) * np.log(x) - (d1 + d2) / 2 * np.log1p(d1 * x / d2))

    below = _integrate(density, 0.0, f, 200000)
    return min(1.0, 2.0 * min(below, 1.0 - below))


def welch(a, b):
    n1, n0 = len(a), len(b)
    v1, v0 = np.var(a, ddof=1), np.var(b, ddof=1)
    s1, s0 = v1 / n1, v0 / n0
    t = (np.mean(a) - np.mean(b)) / math.sqrt(s1 + s0)
    df = (s1 + s0) ** 2 / (s1 * s1 / (n1 - 1) + s0 * s0 / (n0 - 1))
    return t, df


@pytest.fixture(scope="module", params=SCALES)
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_account_contact_overlap(spark, tables):
    study = Study(spark, tables)
    accounts = {r[0].upper() for r in study.accounts().select("account_id").collect() if r[0] is not None}
    referenced = {r[0] for r in study.contacts().select("account_id").collect() if r[0] is not None}
    want = {"left_only": len(accounts - referenced), "matched": len(accounts & referenced),
            "right_only": len(referenced - accounts)}
    total = sum(want.values())
    got = {r.part: (r.n, r.share) for r in profiling.account_contact_overlap(spark, tables).collect()}
    assert {k: v[0] for k, v in got.items()} == want
    for part, (n, share) in got.items():
        assert share == pytest.approx(n / total)


def test_approx_distinct_leads_by_type(spark, tables):
    ev = Study(spark, tables).table("mkt_activities").select("activity_type_id", "lead_id").toPandas()
    exact = ev.dropna(subset=["lead_id"]).groupby("activity_type_id", dropna=False)["lead_id"].nunique()
    got = {r.activity_type_id: r.leads for r in profiling.approx_distinct_leads_by_type(spark, tables).collect()}
    assert len(got) == len(exact)
    for type_id, n in exact.items():
        key = None if pd.isna(type_id) else int(type_id)
        assert abs(got[key] - n) <= max(1, 0.05 * n), type_id


def test_approx_employee_quantiles(spark, tables):
    values = np.sort(np.array([r[0] for r in Study(spark, tables).profile_unlumped().select(
        "number_of_employees").collect() if r[0] is not None], dtype=float))
    n = len(values)
    rows = profiling.approx_employee_quantiles(spark, tables).collect()
    assert [round(r.p, 1) for r in rows] == [round(i / 10, 1) for i in range(1, 10)]
    for r in rows:
        below = np.searchsorted(values, r.value, side="left")
        upto = np.searchsorted(values, r.value, side="right")
        slack = 0.01 * n + 1
        assert below <= r.p * n + slack and upto >= r.p * n - slack, r


def test_welch_recency_t_test(spark, tables):
    feats = Study(spark, tables).recency_features().select("pos_7days", "neg_7days", "qo").toPandas()
    v = feats["pos_7days"] + feats["neg_7days"]
    a, b = v[feats["qo"] == 1].dropna().to_numpy(float), v[feats["qo"] == 0].dropna().to_numpy(float)
    got = profiling.welch_recency_t_test(spark, tables).collect()[0]
    assert (got.n1, got.n0) == (len(a), len(b))
    if len(a) < 2 or len(b) < 2 or (np.var(a) == 0 and np.var(b) == 0):
        assert got.t is None
        return
    t, df = welch(a, b)
    assert got.t == pytest.approx(t, rel=1e-9) and got.df == pytest.approx(df, rel=1e-9)
    assert got.p_value == pytest.approx(t_two_sided(t, df), abs=1e-6)


def test_train_test_label_tests(spark, tables):
    spine = splits.grouped_split(Study(spark, tables).spine(), "account_id").select("qo", "side").toPandas()
    train = spine.loc[spine["side"] == "train", "qo"].dropna().to_numpy(float)
    test = spine.loc[spine["side"] == "test", "qo"].dropna().to_numpy(float)
    got = {r.test: r for r in profiling.train_test_label_tests(spark, tables).collect()}
    w, f = got["welch_t"], got["variance_f"]
    assert (w.train_rows, w.test_rows, f.train_rows, f.test_rows) == (len(train), len(test), len(train), len(test))
    assert w.train_mean == pytest.approx(train.mean()) and w.test_mean == pytest.approx(test.mean())
    t, df = welch(train, test)
    assert w.statistic == pytest.approx(t, rel=1e-9) and w.df1 == pytest.approx(df, rel=1e-9)
    assert w.p_value == pytest.approx(t_two_sided(t, df), abs=1e-6)
    ratio = np.var(test, ddof=1) / np.var(train, ddof=1)
    assert f.statistic == pytest.approx(ratio, rel=1e-9)
    assert (f.df1, f.df2) == (len(test) - 1, len(train) - 1)
    assert f.p_value == pytest.approx(f_two_sided(ratio, len(test) - 1, len(train) - 1), abs=1e-5)


def _irls(x, y, iterations=100):
    beta = np.zeros(x.shape[1])
    for _ in range(iterations):
        p = 1 / (1 + np.exp(-(x @ beta)))
        w = p * (1 - p)
        info = x.T @ (x * w[:, None])
        step = np.linalg.solve(info, x.T @ (y - p))
        beta = beta + step
        if np.max(np.abs(step)) < 1e-12:
            break
    p = 1 / (1 + np.exp(-(x @ beta)))
    info = x.T @ (x * (p * (1 - p))[:, None])
    return beta, np.sqrt(np.diag(np.linalg.inv(info)))


def test_logistic_summary(spark, tables):
    study = Study(spark, tables)
    ev = study.enriched_events().select("lead_id", "opportunity_id", "activity_type_id").toPandas()
    labels = study.lead_pairs().select("lead_id", "opportunity_id", "qo").toPandas()
    types = list(presets.LOGISTIC_ACTIVITY_TYPES)
    counts = pd.crosstab([ev["lead_id"], ev["opportunity_id"]], ev["activity_type_id"])
    counts = counts.reindex(columns=types, fill_value=0).reset_index()
    rows = counts.merge(labels, on=["lead_id", "opportunity_id"], how="inner")
    terms = ["intercept"] + [f"x_{t}" for t in types]
    x_all = np.column_stack([np.ones(len(rows))] + [rows[t].to_numpy(float) for t in types])
    kept = []
    for j in range(x_all.shape[1]):
        if np.linalg.matrix_rank(x_all[:, kept + [j]]) == len(kept) + 1:
            kept.append(j)
    got = {r.term: r for r in modeling.logistic_summary(spark, tables).collect()}
    assert set(got) == set(terms)
    for j, term in enumerate(terms):
        assert (got[term].estimate is None) == (j not in kept), term
    y = rows["qo"].to_numpy(float)
    beta, se = _irls(x_all[:, kept], y)
    if np.max(np.abs(beta)) > 15:
        return  # separated data: the estimates run off to infinity and are not comparable
    for b, s, j in zip(beta, se, kept):
        r = got[terms[j]]
        assert r.estimate == pytest.approx(b, rel=1e-4, abs=1e-6), terms[j]
        assert r.std_error == pytest.approx(s, rel=1e-3), terms[j]


def _exact_kde(x, points):
    n = len(x)
    sd = np.std(x, ddof=1)
    spread = (np.percentile(x, 75) - np.percentile(x, 25)) / 1.34
    low = min(sd, spread)
    bw = 0.9 * (low if low > 0 else max(sd, spread)) * n ** -0.2
    grid = np.linspace(x.min() - 3 * bw, x.max() + 3 * bw, points)
    u = (grid[:, None] - x[None, :]) / bw
    return grid, np.exp(-0.5 * u * u).sum(axis=1) / math.sqrt(2 * math.pi) / (n * bw)


def test_funnel_date_density(spark, tables):
    study = Study(spark, tables)
    epoch = pd.Timestamp("1970-01-01")

    def days(df, col):
        t = pd.to_datetime(df.select(col).toPandas()[col]).dropna()
        return ((t - epoch) / pd.Timedelta(microseconds=1)).to_numpy(float) / 86400e6

    series = {"psl": days(study.spine(), "psl_date"), "conversion": days(study.spine(), "qo_date"),
              "activity": days(study.enriched_events(), "activity_date")}
    got = profiling.funnel_date_density(spark, tables, points=64).toPandas()
    for name, x in series.items():
        mine = got[got["series"] == name].sort_values("point")
        if len(x) < 2:
            assert mine.empty
            continue
        grid, dens = _exact_kde(x, 64)
        assert len(mine) == 64
        assert np.allclose(mine["point"].to_numpy(), grid, rtol=0, atol=1e-6 * max(1.0, abs(grid).max()))
        assert np.abs(mine["density"].to_numpy() - dens).max() < 1e-3 * dens.max(), name


def test_event_pairs_by_dimension(spark, tables):
    ev = Study(spark, tables).enriched_events().select(
        "lead_id", "qo", *profiling.EVENT_DIMENSIONS).toPandas()
    got = {(r.dimension, r.level, r.qo): (r.pairs, r.leads)
           for r in profiling.event_pairs_by_dimension(spark, tables).collect()}
    want = {}
    for dim in profiling.EVENT_DIMENSIONS:
        for (level, qo), part in ev.groupby([ev[dim].astype(object), "qo"], dropna=False):
            level = None if pd.isna(level) else str(level)
            want[(dim, level, int(qo))] = (len(part), part["lead_id"].dropna().nunique())
    assert got == want
