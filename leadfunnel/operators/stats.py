"""Statistical tests and summaries as distributed aggregates."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .distributions import f_two_sided_udf, t_two_sided_udf
from .joins import spread_join
from .ordered import exact_quantiles


def group_moments(df: DataFrame, value: str, group: str, first, second) -> DataFrame:
    """One row: n, mean and sample variance of `value` for two groups (suffixes 1 and 0)."""
    v, g = F.col(value), F.col(group)
    aggs = []
    for level, suffix in ((first, "1"), (second, "0")):
        x = F.when(g == F.lit(level), v)
        aggs += [F.count(x).alias(f"n{suffix}"), F.avg(x).alias(f"mean{suffix}"), F.var_samp(x).alias(f"var{suffix}")]
    return df.where(v.isNotNull()).agg(*aggs)


def welch_t_test(df: DataFrame, value: str, group: str, first=1, second=0) -> DataFrame:
    """Unequal-variance t test between two groups, with Welch-Satterthwaite degrees of freedom.

    Statistic, degrees of freedom and p-value are NULL when a group has fewer
    than two values or both variances are 0.
    """
    m = group_moments(df, value, group, first, second)
    a = F.col("var1") / F.col("n1")
    b = F.col("var0") / F.col("n0")
    valid = (F.col("n1") >= 2) & (F.col("n0") >= 2) & ((F.col("var1") > 0) | (F.col("var0") > 0))
    t = F.when(valid, (F.col("mean1") - F.col("mean0")) / F.sqrt(a + b))
    dof = F.when(valid, (a + b) * (a + b) / (a * a / (F.col("n1") - 1) + b * b / (F.col("n0") - 1)))
    out = m.withColumn("t", t).withColumn("df", dof)
    out = out.withColumn("p_value", t_two_sided_udf(F.col("t"), F.col("df")))
    return out.select("n1", "mean1", "var1", "n0", "mean0", "var0", "t", "df", "p_value")


def variance_f_test(df: DataFrame, value: str, group: str, first, second) -> DataFrame:
    """Ratio of sample variances (first over second) with its two-sided p-value."""
    m = group_moments(df, value, group, first, second)
    valid = (F.col("n1") >= 2) & (F.col("n0") >= 2) & (F.col("var0") > 0)
    ratio = F.when(valid, F.col("var1") / F.col("var0"))
    out = m.withColumn("f", ratio).withColumn("df1", (F.col("n1") - 1).cast("double")).withColumn(
        "df2", (F.col("n0") - 1).cast("double"))
    return out.withColumn("p_value", f_two_sided_udf(F.col("f"), F.col("df1"), F.col("df2")))


def rate_trend(df: DataFrame, x: Column, label: str) -> DataFrame:
    """Least squares of the mean label on x, one unweighted point per distinct x."""
    points = df.select(x.alias("_x"), F.col(label).alias("_y")).where(F.col("_x").isNotNull()).groupBy("_x").agg(
        F.avg("_y").alias("_y"))
    return points.agg(F.count(F.lit(1)).alias("points"), F.regr_slope("_y", "_x").alias("slope"),
                      F.regr_intercept("_y", "_x").alias("intercept"))


def equal_width_histogram(values: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Counts in `bins` equal-width bins from min to max, empty bins included.

    The top value falls in the last bin; when min = max all values are in bin 1.
    No rows when there are no values.
    """
    v = values.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("_v"))
    stats = v.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    lo, hi = stats.select("lo").scalar(), stats.select("hi").scalar()
    width = (hi - lo) / F.lit(bins)
    bin_no = F.when(hi == lo, F.lit(1)).otherwise(F.least(F.floor((F.col("_v") - lo) / width) + 1, F.lit(bins)))
    counts = v.groupBy(bin_no.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = stats.where(F.col("lo").isNotNull()).select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    table = grid.join(F.broadcast(counts), "bin", "left")
    bin_lo = lo + (F.col("bin") - 1) * width
    return table.select(F.col("bin").cast("int"), bin_lo.alias("bin_lo"), (bin_lo + width).alias("bin_hi"),
                        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def kde_bandwidths(vals: DataFrame, by: Sequence[str], points: int) -> DataFrame:
    """Per group of `_x` values: n, bandwidth and the grid start and step of `points` points.

    Bandwidth 0.9 * min(sd, IQR / 1.34) * n^-0.2, falling back to the positive
    one of the two when the minimum is 0; the grid runs from min - 3 bw to
    max + 3 bw. Groups with fewer than two values or a zero bandwidth are dropped.
    """
    moments = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_x").alias("_sd"),
                                    F.min("_x").alias("_min"), F.max("_x").alias("_max"))
    quart = exact_quantiles(vals, "_x", [0.25, 0.75], by).groupBy(*by).agg(
        (F.max(F.when(F.col("p") == 0.75, F.col("quantile"))) - F.max(F.when(F.col("p") == 0.25, F.col("quantile"))))
        .alias("_iqr"))
    stats = moments.join(quart, by, "inner")
    spread = F.col("_iqr") / F.lit(1.34)
    lo = F.least(F.col("_sd"), spread)
    chosen = F.when(lo > 0, lo).otherwise(F.greatest(F.col("_sd"), spread))
    bw = F.lit(0.9) * chosen * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    stats = stats.withColumn("_bw", bw).where((F.col("_n") >= 2) & (F.col("_bw") > 0))
    start = F.col("_min") - F.lit(3.0) * F.col("_bw")
    step = (F.col("_max") - F.col("_min") + F.lit(6.0) * F.col("_bw")) / F.lit(points - 1)
    return stats.select(*by, "_n", "_bw", start.alias("_start"), step.alias("_step"))


def _standard_normal(u: Column) -> Column:
    return F.exp(F.lit(-0.5) * u * u) / F.lit((2 * math.pi) ** 0.5)


def _grouped_values(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Values `_x` with their group `_g`, a struct, so that NULL is a group like any other."""
    group = F.struct(*by) if by else F.struct(F.lit(0).alias("all"))
    return df.where(F.col(value).isNotNull()).select(group.alias("_g"), F.col(value).cast("double").alias("_x"))


def _density(weights: DataFrame, bands: DataFrame, by: Sequence[str], points: int) -> DataFrame:
    """Kernel sums of weighted values (`_g`, `_x`, `_w`) at each grid position of their group.

    Every task sums its values per position before the shuffle, so at most `points` rows a group leave it.
    """
    placed = spread_join(weights, bands, ["_g"], "_x").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("_i"))
    point = F.col("_start") + F.col("_i") * F.col("_step")
    kernel = F.col("_w") * _standard_normal((point - F.col("_x")) / F.col("_bw"))
    sums = placed.groupBy("_g", "_i", "_n", "_bw", point.alias("point")).agg(F.sum(kernel).alias("_s"))
    return sums.select(*[F.col(f"_g.{c}").alias(c) for c in by], (F.col("_i") + 1).alias("position"),
                       F.col("_n").alias("n"), "point", (F.col("_s") / (F.col("_n") * F.col("_bw"))).alias("density"))


def gaussian_density(df: DataFrame, value: str, by: Sequence[str], points: int = 512) -> DataFrame:
    """Gaussian kernel density per group on an even grid of `points` values (bandwidth as in `kde_bandwidths`).

    One row per group and `position` (from 1) with the group's `n` values, the
    `point` and its `density`. The work grows with the number of distinct values
    times `points`; `binned_gaussian_density` bounds it.
    """
    vals = _grouped_values(df, value, by)
    counted = vals.groupBy("_g", "_x").agg(F.count(F.lit(1)).alias("_w"))
    return _density(counted, kde_bandwidths(vals, ["_g"], points), by, points)


def binned_gaussian_density(df: DataFrame, value: str, by: Sequence[str], points: int = 512,
                            bins: int = 4096) -> DataFrame:
    """`gaussian_density` with the values linearly binned first.

    Each value's weight is split between the two nearest of `bins` evenly
    spaced centres spanning the grid, in one partial aggregation; the kernel
    is then evaluated `bins` times per grid point, however many values there
    are. The relative error is of the order of (bin width / bandwidth)^2.
    """
    vals = _grouped_values(df, value, by)
    bands = kde_bandwidths(vals, ["_g"], points)
    width = F.col("_step") * F.lit(points - 1) / F.lit(bins - 1)
    pos = (F.col("_x") - F.col("_start")) / width
    low = F.least(F.greatest(F.floor(pos), F.lit(0)), F.lit(bins - 2)).cast("int")
    frac = pos - low
    shares = F.explode(F.array(F.struct(low.alias("k"), (F.lit(1.0) - frac).alias("w")),
                               F.struct((low + 1).alias("k"), frac.alias("w")))).alias("_b")
    placed = spread_join(vals, bands, ["_g"], "_x").select("_g", "_start", width.alias("_width"), shares)
    weights = placed.groupBy("_g", (F.col("_start") + F.col("_b.k") * F.col("_width")).alias("_x")).agg(
        F.sum("_b.w").alias("_w"))
    return _density(weights, bands, by, points)


def level_distribution(df: DataFrame, features: Sequence[str], counts: Mapping[str, Column],
                       bins: int = 30) -> DataFrame:
    """Rows per level of each feature: `feature`, `level`, `lower`, `upper` and a count per condition in `counts`.

    Text features, and numbers with exactly two distinct values (NULL is one),
    have a row per value. Other numbers have `bins` equal bins from minimum to
    maximum, empty ones included, numbered from 1; their NULLs are a level of
    their own. The rows are counted per distinct value in one pass, and bins are
    made from those counts.
    """
    types = dict(df.dtypes)
    values = [F.struct(F.lit(c).alias("feature"), F.lit(types[c] == "string").alias("_text"),
                       F.col(c).cast("string").alias("level"),
                       (F.lit(None) if types[c] == "string" else F.col(c)).cast("double").alias("_v")) for c in features]
    totals = list(counts)
    counted = df.select(*[cond.alias(name) for name, cond in counts.items()], F.explode(F.array(*values)).alias("_value_of"))
    counted = counted.select("*", "_value_of.*").groupBy("feature", "_text", "level", "_v").agg(*[F.count_if(name).alias(name) for name in totals])
    # One row per feature.
    spans = F.broadcast(counted.groupBy("feature").agg(
        F.min("_v").alias("_lo"), F.max("_v").alias("_hi"),
        (F.first("_text") | (F.count(F.lit(1)) == 2)).alias("_by_value")))
    rows = counted.join(spans, "feature")
    whole = F.col("_by_value") | F.col("_v").isNull()
    none = F.lit(None).cast("double")
    levels = rows.where(whole).select("feature", "level", none.alias("lower"), none.alias("upper"), *totals)
    share = F.try_divide(F.col("_v") - F.col("_lo"), F.col("_hi") - F.col("_lo"))
    number = F.least(F.floor(F.coalesce(share, F.lit(0.0)) * bins) + 1, F.lit(bins)).cast("int")
    filled = rows.where(~whole).groupBy("feature", number.alias("_bin")).agg(*[F.sum(c).alias(c) for c in totals])
    grid = spans.where(~F.col("_by_value") & F.col("_lo").isNotNull()).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("_bin"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    binned = grid.join(filled, ["feature", "_bin"], "left").select(
        "feature", F.col("_bin").cast("string").alias("level"), (F.col("_lo") + (F.col("_bin") - 1) * width).alias("lower"),
        (F.col("_lo") + F.col("_bin") * width).alias("upper"), *[F.coalesce(c, F.lit(0)).alias(c) for c in totals])
    return levels.unionByName(binned)
