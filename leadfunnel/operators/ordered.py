"""Order-dependent aggregates computed without a global single-task window.

A window ordered over a whole table runs in one task. Here the ordering
column is first cut into ranges at approximate quantiles; each range is
accumulated in parallel and the totals of earlier ranges are added as
offsets. The offset table has one row per (group, range), so its size is
bounded by the number of ranges per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_key(col: Column, dtype: str) -> Column:
    if dtype.startswith("timestamp"):
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                col.cast("timestamp_ntz")).cast("double")
    if dtype == "date":
        return F.datediff(col, F.lit("1970-01-01").cast("date")).cast("double")
    return col.cast("double")


def range_bounds(df: DataFrame, key: Column, ranges: int) -> list[float]:
    """Distinct approximate quantiles of `key` cutting it into at most `ranges` parts.

    The result has at most `ranges - 1` values, whatever the size of the data.
    """
    probs = [i / ranges for i in range(1, ranges)]
    row = df.select(F.percentile_approx(key, probs, 10000).alias("b")).first()
    values = row["b"] if row is not None and row["b"] is not None else []
    return sorted({float(v) for v in values if v is not None})


def with_ranges(df: DataFrame, order_col: str, ranges: int | None = None, name: str = "_range") -> DataFrame:
    """Add a range number that is monotone in `order_col`, cut at approximate quantiles.

    There are as many ranges as the session has shuffle partitions, unless `ranges` says otherwise.
    """
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dtype = df.schema[order_col].dataType.simpleString()
    key = _order_key(F.col(order_col), dtype)
    bounds = range_bounds(df, key, ranges) if ranges > 1 else []
    inf = float("inf")
    bounds = [b for b in bounds if abs(b) < inf]
    if not bounds:
        return df.withColumn(name, F.lit(0))
    # Missing values come first, and NaN ("keep") last, as in Spark's order.
    keyed = df.withColumn("_order", F.coalesce(key, F.lit(-inf)))
    numbered = Bucketizer(splits=[-inf, *bounds, inf], inputCol="_order", outputCol=name, handleInvalid="keep").transform(keyed)
    return numbered.withColumn(name, F.col(name).cast("int")).drop("_order")


def running_totals(df: DataFrame, order_cols: Sequence[str], sum_cols: Sequence[str], by: Sequence[str] = (),
                   ranges: int | None = None, prefix: str = "cum_") -> DataFrame:
    """Inclusive running sums of `sum_cols` in ascending order of `order_cols`, within `by`.

    Rows tied on all order columns are summed in an arbitrary but consistent
    order; aggregate to distinct order values first when ties must count together.
    """
    by = list(by)
    ranged = with_ranges(df, order_cols[0], ranges)
    part = by + ["_range"]
    w = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(c).over(w).alias(f"_local_{c}") for c in sum_cols])
    totals = ranged.groupBy(*part).agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    wo = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, *[F.coalesce(F.sum(f"_tot_{c}").over(wo), F.lit(0)).alias(f"_off_{c}")
                                     for c in sum_cols])
    offsets = F.broadcast(offsets) if not by else offsets
    joined = local.join(offsets, part, "inner")
    out = [F.col(c) for c in df.columns]
    out += [(F.col(f"_off_{c}") + F.col(f"_local_{c}")).alias(f"{prefix}{c}") for c in sum_cols]
    return joined.select(*out)


def sequence_number(df: DataFrame, by: Sequence[str], order_cols: Sequence[str], name: str = "seq",
                    ranges: int | None = None) -> DataFrame:
    """1, 2, ... per group in the order of `order_cols` (which should be unique within a group)."""
    counted = df.withColumn("_one", F.lit(1))
    numbered = running_totals(counted, order_cols, ["_one"], by, ranges, prefix="_cum")
    return numbered.withColumn(name, F.col("_cum_one").cast("int")).drop("_one", "_cum_one")


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    ranges: int | None = None) -> DataFrame:
    """Exact quantiles by linear interpolation (position p * (n - 1) in the sorted values).

    Values are counted per distinct value, ranked with running totals, and only
    the one or two values around each position are kept. Returns one row per
    (by..., p) with `n` and `quantile`; groups without values give no rows.
    """
    by = list(by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_totals(counts, [value], ["_n"], by, ranges, prefix="_cum")
    totals = counts.groupBy(*by).agg(F.sum("_n").alias("_total"))
    if by:
        ranked = ranked.join(totals, by, "inner")
    else:
        ranked = ranked.withColumn("_total", totals.select("_total").scalar())
    grid = F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p")
    spread = ranked.select(*by, F.col(value).cast("double").alias("_v"), "_n", "_cum_n", "_total", grid)
    pos = F.col("p") * (F.col("_total") - 1)
    spread = spread.withColumn("_pos", pos).withColumn("_lo", F.floor("_pos")).withColumn("_hi", F.ceil("_pos"))
    prev = F.col("_cum_n") - F.col("_n")
    near = spread.where((prev <= F.col("_hi")) & (F.col("_cum_n") > F.col("_lo")))
    def covers(rank: str) -> Column:
        return (prev <= F.col(rank)) & (F.col(rank) < F.col("_cum_n"))

    picked = near.groupBy(*by, "p").agg(
        F.max(F.when(covers("_lo"), F.col("_v"))).alias("_vlo"),
        F.max(F.when(covers("_hi"), F.col("_v"))).alias("_vhi"),
        F.first("_pos").alias("_pos"), F.first("_lo").alias("_lo"), F.first("_total").alias("n"),
    )
    q = F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))
    return picked.select(*by, "p", F.col("n").cast("bigint").alias("n"), q.alias("quantile"))


def row_positions(df: DataFrame, order_cols: Sequence[str], name: str = "row_id") -> DataFrame:
    """1-based position of each row in the order of `order_cols`, computed without a single-task window.

    Rows are range-partitioned and sorted, the result is checkpointed so its
    partitions stay fixed, and each row's position is its index within its
    partition plus the number of rows in earlier partitions (a table with one
    row per partition).
    """
    from ..sources.stages import ensure_checkpoint_dir
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols).checkpoint()
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_start"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_start", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    joined = tagged.join(F.broadcast(offsets), "_pid", "inner")
    position = F.col("_off") + (F.col("_mid") - F.col("_start")) + F.lit(1)
    return joined.select(*[F.col(c) for c in df.columns], position.cast("bigint").alias(name))
