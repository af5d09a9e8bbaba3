"""Grouped, repeatable splits and samples.

Assignment hashes a seed with the group id, so a group's side or fold
depends only on its id and the seed: never on partitioning, row order or
other groups. Every row of a group lands on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import presets

_SCALE = float(2 ** 32)


def hash_bits(seed: int, col: Column) -> Column:
    """The first 32 bits of md5(`seed:id`) as a non-negative integer."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def hash_unit(seed: int, col: Column) -> Column:
    """A number in [0, 1) that depends only on the seed and the id."""
    return hash_bits(seed, col) / F.lit(_SCALE)


def grouped_split(df: DataFrame, group: str, train: float = presets.TRAIN_SHARE, seed: int = presets.SPLIT_SEED,
                  name: str = "side") -> DataFrame:
    """Add `side` = train or test, about `train` of the groups on the train side."""
    return df.withColumn(name, F.when(hash_unit(seed, F.col(group)) < F.lit(train), F.lit("train")).otherwise(
        F.lit("test")))


def grouped_folds(df: DataFrame, group: str, k: int = presets.N_FOLDS, seed: int = presets.FOLD_SEED,
                  name: str = "fold") -> DataFrame:
    """Add `fold` in 0..k-1, the same for all rows of a group."""
    return df.withColumn(name, F.pmod(hash_bits(seed, F.col(group)), F.lit(k)).cast("int"))


def sample_entities(df: DataFrame, entity: str, n: int = presets.SAMPLE_ACCOUNTS,
                    seed: int = presets.SAMPLE_SEED) -> DataFrame:
    """All rows of `n` entities drawn without replacement by a seeded hash.

    The draw is the n smallest hash values: a bounded top-n, then a semi-join
    with that n-row table.
    """
    ids = df.select(entity).where(F.col(entity).isNotNull()).distinct()
    chosen = ids.withColumn("_h", hash_bits(seed, F.col(entity))).orderBy("_h", entity).limit(n).select(entity)
    return df.join(F.broadcast(chosen), entity, "left_semi")
