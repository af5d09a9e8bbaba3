"""Near-duplicate texts by SimHash fingerprints and tables of pivot distances.

A fingerprint holds, for each of 64 bits, whether most shingle hashes of the
text have it. Near duplicates differ in few bits. To find such pairs without
comparing all, every distinct fingerprint gets a table row with its Hamming
distances to many reference fingerprints (pivots). By the triangle inequality,
fingerprints that are d bits apart have distances to any pivot that differ by d
at most, so a pair with a larger difference in any coordinate is discarded.

The pivots are the zero fingerprint and, for every pair of neighbouring bits,
the fingerprint with just these two set. A coordinate minus the first one then
depends on two bits only. Pairs d bits apart can differ in no more than d of the
groups of such coordinates, so they agree in all others, and these agreeing
coordinates are the keys on which candidates meet.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..sources.tables import large_table
from .components import connected_components
from .storage import corpus_table, run_folder, stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BITS = 64
PIVOTS = [0] + [3 << i for i in range(0, BITS, 2)]
# Groups of coordinates beyond the maximum distance. With more of them, candidates agree in more coordinates.
SPARE_GROUPS = 4
# Shingle hashes whose bits are counted at once.
HASHES_PER_STEP = 100_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles, A-Z lower-cased and repeats included; zero without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    spans = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in spans], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), HASHES_PER_STEP):
        octets = hashes[at:at + HASHES_PER_STEP].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """SimHash as a 64-bit integer column."""
    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _signed(value: int) -> Column:
    return F.lit(value - (1 << BITS) if value >> (BITS - 1) else value).cast("long")


def pivot_table(fingerprints: DataFrame) -> DataFrame:
    """Add to each `fingerprint` its Hamming distances to all pivots."""
    distances = [F.bit_count(F.col("fingerprint").bitwiseXOR(_signed(p))).cast("byte") for p in PIVOTS]
    return fingerprints.withColumn("distances", F.array(*distances))


def _candidate_keys(max_distance: int) -> Column:
    """One key per choice of coordinate groups in which a close pair can agree."""
    groups = max_distance + SPARE_GROUPS
    own = [F.col("distances")[i] - F.col("distances")[0] for i in range(1, len(PIVOTS))]
    agreeing = combinations(range(groups), groups - max_distance)
    return F.array(*[F.xxhash64(F.lit(k), *[c for i, c in enumerate(own) if i % groups in chosen])
                     for k, chosen in enumerate(agreeing)])


def close_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """All pairs (a, b), a < b, of the distinct `fingerprint` values that are at most `max_distance` bits apart."""
    keyed = pivot_table(fingerprints).select("fingerprint", "distances", F.explode(_candidate_keys(max_distance)).alias("key"))
    a = keyed.select("key", F.col("fingerprint").alias("a"), F.col("distances").alias("da"))
    b = keyed.select("key", F.col("fingerprint").alias("b"), F.col("distances").alias("db"))
    near = reduce(Column.__and__, [F.abs(F.col("da")[i] - F.col("db")[i]) <= max_distance for i in range(len(PIVOTS))])
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # Keys and distances take far more room than the fingerprints they are made from.
    return (large_table(a).join(b, "key").where((F.col("a") < F.col("b")) & near).where(apart <= max_distance)
            .select("a", "b").distinct())


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """For each row of `docs` (doc_id, text): doc_id, fingerprint, text_key and the `first` row of its group that has a doc_id.

    The first row is the one with the smallest (doc_id, fingerprint, text_key).
    """
    folder = run_folder(docs.sparkSession, "simhash")
    prints = large_table(stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
        fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")), folder, "fingerprints"))
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "fingerprint", "text_key"))
    classes = prints.groupBy("fingerprint").agg(F.min(named).alias("first"))
    linked = connected_components(close_pairs(classes.select("fingerprint"), max_distance), folder)
    grouped = classes.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    least = grouped.groupBy("component").agg(F.min("first").alias("least"))
    members = grouped.join(least, "component").select("fingerprint", F.col("least").alias("first"))
    return prints.join(members, "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group the texts of `docs` (doc_id, text) whose fingerprints are linked by steps of at most `max_distance` bits.

    One row per row of `docs`: doc_id, fingerprint (a 64-bit integer) and
    component_id, the smallest doc_id of the group. Copies share a fingerprint
    and are compared once. Texts without words have fingerprint zero and are
    linked like any other; a group without any doc_id has no component_id; an
    empty table gives no rows; other columns are ignored.
    """
    return _grouped(docs, shingle_words, max_distance).select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Keep, with all its columns, the document with the smallest doc_id of each group of near duplicates.

    If different texts share a doc_id, each group still keeps exactly one of its
    rows. Documents without a doc_id are kept, since nothing names them.
    """
    groups = _grouped(docs, shingle_words, max_distance)
    is_first = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    later = groups.where(~is_first).select(F.col("doc_id").alias("_later"), F.col("text_key").alias("_later_key")).distinct()
    keyed = docs.where(F.col("doc_id").isNotNull()).withColumn("_text_key", F.xxhash64("text"))
    kept = keyed.join(later, (F.col("doc_id") == F.col("_later")) & (F.col("_text_key") == F.col("_later_key")), "left_anti")
    return kept.dropDuplicates(["doc_id", "_text_key"]).drop("_text_key").unionByName(docs.where(F.col("doc_id").isNull()))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the corpus."""
    found = near_duplicates(corpus_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
