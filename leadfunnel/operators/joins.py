"""Join operators of the study.

Nothing is broadcast here: Spark decides that from sizes, and never does it for
tables marked with `large_table`. Where one key may hold a large share of the
facts, its rows are spread over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks over which the facts of one key are spread.
KEY_SHARES = 16


def spread_join(facts: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str,
                shares: int = KEY_SHARES) -> DataFrame:
    """Inner equi-join of many facts with few lookup rows per key, for keys that may hold a large share of the facts.

    Facts of a key are divided by a hash of `spread_by`, and every share meets
    its own copy of the key's lookup rows.
    """
    divided = facts.withColumn("_share", F.pmod(F.xxhash64(spread_by), F.lit(shares)).cast("int"))
    copied = lookup.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    return divided.join(copied, [*keys, "_share"], "inner").drop("_share")


def cutoff_join(events: DataFrame, pairs: DataFrame, key: str, ts: str, cutoff: str,
                spread_by: str | None = None) -> DataFrame:
    """Pair each event with every pair row of its key, dropping pairs where the event is later than the cutoff.

    A NULL event time or NULL cutoff keeps the pair; ties are kept. A key's
    events are spread over several tasks by `spread_by`, else by their time.
    """
    late = F.coalesce(F.col(ts) > F.col(cutoff), F.lit(False))
    return spread_join(events, pairs, [key], spread_by or ts).where(~late)


def latest_cutoffs(spine: DataFrame, key: str, cutoff: str) -> DataFrame:
    """The latest cutoff per key, NULL if one of its rows has none: a fact up to it is admitted by some row."""
    open_ended = F.bool_or(F.col(cutoff).isNull())
    return spine.groupBy(key).agg(F.when(~open_ended, F.max(cutoff)).alias(cutoff))


def admitting_pairs(facts: DataFrame, fact_key: str, fact_ts: str, spine: DataFrame,
                    spine_key: str, cutoff: str, weight: str = "admitting_rows") -> DataFrame:
    """Facts paired with the spine rows of their key that admit them.

    A spine row admits a fact when its cutoff is NULL or the fact is not later
    than the cutoff. Spine rows are first reduced to (key, cutoff) with a row
    count, so the pairing grows with the number of distinct cutoffs of a key,
    not with its rows; `weight` holds how many spine rows each pair stands for.
    Facts admitted by no row are dropped.
    """
    grouped = spine.groupBy(spine_key, cutoff).agg(F.count(F.lit(1)).alias(weight))
    f, g = facts.alias("_f"), grouped.alias("_g")
    cond = (F.col(f"_f.{fact_key}") == F.col(f"_g.{spine_key}")) & (
        F.col(f"_g.{cutoff}").isNull() | (F.col(f"_f.{fact_ts}") <= F.col(f"_g.{cutoff}")))
    return f.join(g, cond, "inner").select("_f.*", F.col(f"_g.{weight}"))


def semi_join_any_key(facts: DataFrame, fact_key: str, spine: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Facts whose key equals any of the spine's key columns, as one equi semi-join."""
    ids = spine.select(F.explode(F.array(*[F.col(k) for k in keys])).alias("_id")).where(F.col("_id").isNotNull()).distinct()
    return facts.join(ids, facts[fact_key] == ids["_id"], "left_semi")


def key_overlap(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Distinct keys found only left, on both sides, and only right, with shares."""
    lk = left.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct().withColumn("_l", F.lit(True))
    rk = right.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct().withColumn("_r", F.lit(True))
    both = lk.join(rk, "_k", "full")
    counts = both.agg(
        F.count_if(F.col("_l") & F.col("_r").isNull()).alias("left_only"),
        F.count_if(F.col("_l") & F.col("_r")).alias("matched"),
        F.count_if(F.col("_l").isNull() & F.col("_r")).alias("right_only"),
    )
    long = counts.unpivot([], ["left_only", "matched", "right_only"], "part", "n")
    total = counts.select((F.col("left_only") + F.col("matched") + F.col("right_only")).alias("t")).scalar()
    return long.withColumn("share", F.try_divide(F.col("n").cast("double"), total))
