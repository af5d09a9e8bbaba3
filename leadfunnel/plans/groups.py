"""Company groups: accounts that belong together through their parent accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalize_id
from ..operators.graphs import linked_groups
from ..operators.splits import grouped_split
from .study import Study


def account_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The company group of each account, the group's opportunities, and whether the train/test split tears it apart.

    Accounts are linked by their parent accounts, over any number of steps, also
    through a parent that is no account itself. `group_id` is the smallest account
    id of the group, in upper case. `torn` groups have study rows on both sides of
    the split, so the model is tested on companies that it has partly seen.
    """
    study = Study(spark, tables_dir)
    accounts = study.accounts(("account_id", "parent_account_id")).select(
        "account_id", normalize_id(F.col("account_id")).alias("node"), normalize_id(F.col("parent_account_id")).alias("parent"))
    found = linked_groups(accounts.select(F.col("node").alias("a"), F.coalesce("parent", "node").alias("b")))
    members = accounts.join(found, "node").select("account_id", "node", "label")

    sides = grouped_split(study.spine().select(F.col("account_id").alias("node"), "opportunity_id", "qo"), "node")
    # An opportunity belongs to one account, so distinct ones can be counted per account and added up.
    pairs = sides.groupBy("node", "side", "opportunity_id").agg(F.max("qo").alias("qo"))
    per_account = pairs.groupBy("node", "side").agg(F.count(F.lit(1)).alias("opportunities"), F.sum("qo").alias("converted"))
    studied = members.select("node", "label").distinct().join(per_account, "node").groupBy("label").agg(
        F.sum("opportunities").alias("opportunities"), F.sum("converted").alias("converted"),
        (F.min("side") != F.max("side")).alias("torn"))
    groups = members.groupBy("label").agg(F.min("node").alias("group_id"), F.count(F.lit(1)).alias("accounts")).join(studied, "label", "left")
    return members.join(groups, "label").select(
        "account_id", "group_id", "accounts", F.coalesce("opportunities", F.lit(0)).cast("long").alias("opportunities"),
        F.coalesce("converted", F.lit(0)).cast("long").alias("converted"), F.coalesce("torn", F.lit(False)).alias("torn"))
