"""Operators on small invented tables, checked against hand-worked or brute-force answers."""

import datetime as dt
import math
import random

import numpy as np

from pyspark.sql import functions as F

from leadfunnel.operators import joins, lumping, ordered, splits, stats, temporal
from leadfunnel.operators.distributions import f_upper, incomplete_beta, normal_two_sided, t_two_sided


def test_running_totals_match_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("ab"), i, rnd.randint(0, 9)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, k int, v int")
    got = {(r.g, r.k): r.cum_v for r in ordered.running_totals(df, ["k"], ["v"], ["g"], ranges=7).collect()}
    for g in "ab":
        acc = 0
        for _, k, v in sorted(x for x in rows if x[0] == g):
            acc += v
            assert got[(g, k)] == acc


def test_exact_quantiles_interpolate(spark):
    rnd = random.Random(5)
    vals = [rnd.randint(0, 50) for _ in range(201)] + [None]
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    got = {r.p: r.quantile for r in ordered.exact_quantiles(df, "v", [0.1, 0.25, 0.5, 0.9], ranges=5).collect()}
    xs = sorted(v for v in vals if v is not None)
    for p, q in got.items():
        pos = p * (len(xs) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(xs) - 1)
        assert abs(q - (xs[lo] + (pos - lo) * (xs[hi] - xs[lo]))) < 1e-9


def test_snapshot_picks_latest_valid_version(spark):
    t = dt.datetime
    rows = [("A", "old", t(2020, 1, 1), None), ("A", "new", t(2020, 6, 1), None), ("A", "new", t(2020, 6, 1), None),
            ("B", "gone", t(2019, 1, 1), t(2020, 1, 1)), ("C", "late", t(2022, 1, 1), None)]
    df = spark.createDataFrame(rows, "id string, v string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = {r.id: r.v for r in temporal.snapshot_as_of(df, "id", t(2021, 4, 1)).collect()}
    assert got == {"A": "new"}


def test_cutoff_join_keeps_nulls_and_ties(spark):
    t = dt.datetime
    ev = spark.createDataFrame([(1, 7, t(2021, 1, 10)), (2, 7, None), (3, 7, t(2021, 1, 11))],
                               "id int, lead_id int, ts timestamp_ntz")
    pairs = spark.createDataFrame([(7, "O1", t(2021, 1, 10)), (7, "O2", None)], "lead_id int, opp string, cut timestamp_ntz")
    got = sorted((r.id, r.opp) for r in joins.cutoff_join(ev, pairs, "lead_id", "ts", "cut").collect())
    assert got == [(1, "O1"), (1, "O2"), (2, "O1"), (2, "O2"), (3, "O2")]


def test_admitting_pairs_weights(spark):
    t = dt.datetime
    spine = spark.createDataFrame([("C1", t(2021, 1, 10)), ("C1", None), ("C1", t(2021, 1, 10))],
                                  "key string, cut timestamp_ntz")
    facts = spark.createDataFrame([("v1", "C1", t(2021, 1, 5)), ("v2", "C1", t(2021, 1, 20))],
                                  "id string, key string, ts timestamp_ntz")
    pairs = joins.admitting_pairs(facts, "key", "ts", spine, "key", "cut")
    got = {r.id: 0 for r in pairs.collect()}
    for r in pairs.collect():
        got[r.id] += r.admitting_rows
    assert got == {"v1": 3, "v2": 1}


def test_lump_rare_levels(spark):
    rows = [("c1", "x"), ("c1", "x"), ("c1", "x"), ("c2", "y"), ("c3", "y"), ("c4", None)]
    df = spark.createDataFrame(rows, "contact_id string, lvl string")
    kept = lumping.fit_rare_levels(df, ["lvl"], "contact_id", min_count=2)
    got = sorted((r.contact_id, r.lvl) for r in lumping.apply_rare_levels(df, kept, ["lvl"]).distinct().collect())
    assert got == [("c1", "Other"), ("c2", "y"), ("c3", "y"), ("c4", "Other")]
    same = lumping.apply_rare_levels(df, lumping.fit_rare_levels(df, ["lvl"], "contact_id", 1), ["lvl"])
    assert sorted(map(tuple, same.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_grouped_split_keeps_groups_whole(spark):
    df = spark.range(20000).select((F.col("id") % 4000).cast("string").alias("acct"), "id")
    s = splits.grouped_split(df, "acct")
    assert s.groupBy("acct").agg(F.count_distinct("side").alias("k")).where("k > 1").count() == 0
    share = s.select("acct", "side").distinct().where("side = 'train'").count() / 4000
    assert abs(share - 0.7) < 0.02
    again = splits.grouped_split(df.repartition(7), "acct")
    assert s.select("acct", "side").distinct().subtract(again.select("acct", "side").distinct()).count() == 0


def test_distributions():
    assert abs(incomplete_beta(2.0, 3.0, 0.4) - 0.5248) < 1e-4
    assert abs(t_two_sided(2.0, 10.0) - 0.07338803) < 1e-6
    assert abs(f_upper(3.0, 5.0, 10.0) - 0.0655576) < 1e-6
    assert abs(normal_two_sided(1.96) - 0.0499958) < 1e-6


def test_welch_test_on_known_samples(spark):
    a, b = [1.0, 2.0, 3.0, 4.0, 5.0], [2.0, 4.0, 6.0, 8.0, 10.0, 12.0]
    df = spark.createDataFrame([(v, 1) for v in a] + [(v, 0) for v in b], "v double, g int")
    r = stats.welch_t_test(df, "v", "g").first()

    def mean_var(x):
        m = sum(x) / len(x)
        return m, sum((t - m) ** 2 for t in x) / (len(x) - 1)

    (m1, v1), (m0, v0) = mean_var(a), mean_var(b)
    se1, se0 = v1 / len(a), v0 / len(b)
    t = (m1 - m0) / math.sqrt(se1 + se0)
    dof = (se1 + se0) ** 2 / (se1 ** 2 / (len(a) - 1) + se0 ** 2 / (len(b) - 1))
    assert abs(r.t - t) < 1e-12 and abs(r.df - dof) < 1e-9
    c = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(dof * math.pi)
    xs = np.linspace(abs(t), 400.0, 2_000_001)
    tail = np.trapezoid(c * (1 + xs ** 2 / dof) ** (-(dof + 1) / 2), xs)
    assert abs(r.p_value - 2 * tail) < 1e-6


def test_split_and_fold_jobs_keep_accounts_whole(spark, data_root):
    import os
    from leadfunnel.plans import spine
    tables = os.path.join(data_root, "sf0.01")
    split = spine.grouped_split(spark, tables)
    assert split.groupBy("account_id").agg(F.count_distinct("side").alias("k")).where("k > 1").count() == 0
    assert split.count() == spine.build_spine(spark, tables).count()
    folds = spine.grouped_folds(spark, tables)
    assert folds.count() == split.where("side = 'train'").count()
    assert folds.groupBy("account_id").agg(F.count_distinct("fold").alias("k")).where("k > 1").count() == 0
    assert {r.fold for r in folds.select("fold").distinct().collect()} <= set(range(10))
