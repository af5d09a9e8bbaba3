"""Reading the corpus tables and storing intermediate results of a run.

Intermediate tables are written below the session's shared folder (see
`sources.stages.stage_root`), one new folder per run, so every executor and
the driver see them and a lost executor never takes results with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..sources.stages import stage_root
from ..sources.tables import table_path


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the corpus, with the schema its files declare."""
    return spark.read.parquet(table_path(tables_dir, name))


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder for the files of one run."""
    return f"{stage_root(spark).rstrip('/')}/llm/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table once and return it read back, so later steps start from its files."""
    path = f"{folder}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
