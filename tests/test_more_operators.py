"""More operators on small invented tables with odd rows, against brute-force answers."""

import math
import random

from pyspark.sql import functions as F

from leadfunnel.functions import scalars
from leadfunnel.operators import aggregates, filters, joins, ordered, reshape, stats


def test_step_label_with_data_derived_limit(spark):
    df = spark.createDataFrame([(1e9,), (7e9,), (12e9,), (-1.0,), (None,)], "r double")
    top = df.select(F.max("r")).scalar()
    last = F.floor(top / F.lit(5e9)) * F.lit(5e9)
    got = [r.b for r in df.select(scalars.step_label(F.col("r"), 5e9, last, 1e9).alias("b")).collect()]
    assert got == ["0", "5", None, None, None]


def test_pivot_values_and_unpivot(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", "y", 2), ("b", "x", 3)], "k string, cell string, v int")
    wide = reshape.pivot_values(df, ["k"], F.col("cell"), "v", ["x", "y", "z"])
    got = {r.k: (r.x, r.y, r.z) for r in wide.collect()}
    assert got == {"a": (1, 2, None), "b": (3, None, None)}
    kept = reshape.unpivot_features(wide, ["k"], ["x", "y", "z"])
    assert kept.count() == 6
    assert reshape.unpivot_features(wide, ["k"], ["x", "y", "z"], nulls="drop").count() == 3
    zeroed = reshape.unpivot_features(wide, ["k"], ["x", "y", "z"], nulls="zero")
    assert zeroed.where(F.col("value").isNull()).count() == 0 and zeroed.agg(F.sum("value")).first()[0] == 6


def test_level_cells_count_every_combination(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice("pq"), rnd.choice(["u", "v", None])) for _ in range(200)]
    df = spark.createDataFrame(rows, "a string, b string").withColumn("k", F.lit(1))
    cells = reshape.level_cells([("a", [("p", "p"), ("q", "q")]), ("b", [("u", "u"), ("v", "v"), (None, "na")])])
    got = reshape.count_cells(df, ["k"], cells).first().asDict()
    for a in "pq":
        for b, name in (("u", "u"), ("v", "v"), (None, "na")):
            assert got[f"{a}_{name}"] == sum(1 for r in rows if r == (a, b))


def test_semi_join_any_key_and_overlap(spark):
    spine = spark.createDataFrame([("o1", "c1", "a1"), ("o2", None, "a2")], "o string, c string, a string")
    facts = spark.createDataFrame([("f1", "c1"), ("f2", "a2"), ("f3", "zz"), ("f4", None)], "id string, key string")
    got = sorted(r.id for r in joins.semi_join_any_key(facts, "key", spine, ["o", "c", "a"]).collect())
    assert got == ["f1", "f2"]
    left = spark.createDataFrame([("x",), ("y",), ("y",), (None,)], "k string")
    right = spark.createDataFrame([("y",), ("z",)], "k string")
    parts = {r.part: (r.n, r.share) for r in joins.key_overlap(left, right, "k").collect()}
    assert {p: n for p, (n, _) in parts.items()} == {"left_only": 1, "matched": 1, "right_only": 1}
    assert abs(sum(s for _, s in parts.values()) - 1.0) < 1e-12


def test_sales_rules_and_drop_counts(spark):
    rows = [("1", "r", "contact", "phonecall", "Done"), ("2", None, "contact", "email", "Done"),
            ("3", "r", "contact", "email", "Sent"), ("4", "r", "lead", "task", None),
            ("5", "r", "account", "new_pipelineupdate", "Done"), ("6", "r", "opportunity", "new_discoverycall", "Made")]
    df = spark.createDataFrame(rows, "activity_id string, regarding_id string, id_type string, activity_type string, "
                                     "status_name string")
    kept = {r.activity_id: r.activity_type for r in filters.filter_sales_activities(df).collect()}
    assert kept == {"1": "phonecall", "6": "othercall"}
    drops = {r.rule: r.rows for r in filters.sales_activity_drop_counts(df).collect()}
    assert drops == {"input_rows": 6, "regarding_id_present": 1, "status_not_sent": 2, "type_allowed": 1,
                     "target_known": 1}


def test_trim_outliers_and_frequency(spark):
    df = spark.createDataFrame([(5,), (10,), (11,), (None,)], "t int")
    assert filters.trim_outliers(df, "t", 10, inclusive=True, keep_null=True).count() == 3
    assert filters.trim_outliers(df, "t", 10).count() == 1
    freq = {r.t: r.n for r in aggregates.frequency(df, ["t"]).collect()}
    assert freq == {5: 1, 10: 1, 11: 1, None: 1}


def test_missing_rates_count_entities_once(spark):
    rows = [("c1", None, "x"), ("c1", "a", "x"), ("c2", "b", None), ("c3", "b", "y")]
    df = spark.createDataFrame(rows, "id string, u string, v string")
    got = {r.column_name: (r.missing, r.total) for r in aggregates.missing_rates(df, "id", ["u", "v"], "e").collect()}
    assert got == {"u": (1, 3), "v": (1, 3)}


def test_histogram_edges(spark):
    same = spark.createDataFrame([(4,), (4,), (None,)], "v int")
    rows = stats.equal_width_histogram(same, "v", 5).collect()
    assert [r.n for r in sorted(rows, key=lambda r: r.bin)] == [2, 0, 0, 0, 0]
    empty = spark.createDataFrame([(None,)], "v int")
    assert stats.equal_width_histogram(empty, "v", 5).count() == 0
    vals = list(range(0, 101))
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    counts = {r.bin: r.n for r in stats.equal_width_histogram(df, "v", 10).collect()}
    assert counts[10] == 11 and sum(counts.values()) == 101


def test_density_matches_brute_force(spark):
    rnd = random.Random(2)
    xs = [rnd.gauss(0, 1) for _ in range(150)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = sorted((r.point, r.density) for r in stats.gaussian_density(df, "x", [], points=64).collect())
    n = len(xs)
    s = sorted(xs)

    def q(p):
        pos = p * (n - 1)
        lo = int(pos)
        return s[lo] + (pos - lo) * (s[min(lo + 1, n - 1)] - s[lo])

    mean = sum(xs) / n
    sd = math.sqrt(sum((x - mean) ** 2 for x in xs) / (n - 1))
    bw = 0.9 * min(sd, (q(0.75) - q(0.25)) / 1.34) * n ** -0.2
    for point, dens in got[::7]:
        want = sum(math.exp(-0.5 * ((point - x) / bw) ** 2) for x in xs) / (n * bw * math.sqrt(2 * math.pi))
        assert abs(dens - want) < 1e-9
    assert abs(got[0][0] - (min(xs) - 3 * bw)) < 1e-9 and abs(got[-1][0] - (max(xs) + 3 * bw)) < 1e-9


def test_sequence_and_row_positions(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice("abc"), rnd.randint(0, 30), f"id{i:03d}") for i in range(300)]
    df = spark.createDataFrame(rows, "g string, t int, id string")
    seq = {r.id: r.seq for r in ordered.sequence_number(df, ["g"], ["t", "id"], ranges=6).collect()}
    for g in "abc":
        mine = sorted((x[1], x[2]) for x in rows if x[0] == g)
        assert [seq[i] for _, i in mine] == list(range(1, len(mine) + 1))
    pos = {r.id: r.row_id for r in ordered.row_positions(df.repartition(5), ["g", "id"]).collect()}
    want = sorted(rows, key=lambda x: (x[0], x[2]))
    assert [pos[x[2]] for x in want] == list(range(1, len(rows) + 1))


def test_command_line_runs_a_job(spark, data_root, tmp_path):
    import os

    from leadfunnel.__main__ import main
    from leadfunnel.jobs import JOBS
    assert "lead_recency_features" in JOBS and len(JOBS) >= 70
    out = str(tmp_path / "out")
    assert main(["class_ratio", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_binned_density_is_close_to_the_exact_one(spark):
    from leadfunnel.operators import stats
    rnd = random.Random(4)
    rows = [("a", rnd.gauss(0, 1)) for _ in range(1500)] + [("b", rnd.expovariate(0.2)) for _ in range(700)]
    rows += [("b", None), ("c", 1.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    exact = {(r.g, round(r.point, 9)): r.density for r in stats.gaussian_density(df, "x", ["g"], 64).collect()}
    binned = {(r.g, round(r.point, 9)): r.density
              for r in stats.binned_gaussian_density(df, "x", ["g"], 64).collect()}
    assert set(exact) == set(binned) and {g for g, _ in exact} == {"a", "b"}
    for g in "ab":
        top = max(v for (h, _), v in exact.items() if h == g)
        assert max(abs(binned[k] - v) for k, v in exact.items() if k[0] == g) < 1e-4 * top


def test_tables_are_found_as_files_or_folders_and_by_uri(spark, data_root, tmp_path):
    import os

    from leadfunnel.sources import tables
    root = os.path.join(data_root, "sf0.001")
    assert tables.table_path(root, "crm_accounts") == f"{root}/crm_accounts.parquet"
    assert tables.table_path("file://" + root, "crm_accounts") == f"file://{root}/crm_accounts.parquet"
    spark.read.parquet(f"{root}/crm_accounts.parquet").write.parquet(str(tmp_path / "crm_accounts"))
    uri = "file://" + str(tmp_path)
    assert tables.table_path(uri, "crm_accounts") == f"{uri}/crm_accounts"
    assert tables.read_table(spark, uri, "crm_accounts").count() == spark.read.parquet(
        f"{root}/crm_accounts.parquet").count()


def test_input_signature_sees_changed_tables(spark, data_root, tmp_path):
    import os

    from leadfunnel.sources import tables
    source = spark.read.parquet(os.path.join(data_root, "sf0.001", "crm_accounts.parquet"))
    root = str(tmp_path)
    source.write.parquet(os.path.join(root, "crm_accounts"))
    first = tables.input_signature(spark, root)
    assert "crm_accounts" in first and "crm_contacts" not in first
    source.limit(3).write.mode("append").parquet(os.path.join(root, "crm_accounts"))
    assert tables.input_signature(spark, root) != first
