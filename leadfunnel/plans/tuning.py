"""Cross-validated choice of the number of boosted trees.

Boosting is sequential, so the first k trees of a fit with K >= k trees are
exactly the fit with k trees. Each fold is therefore fitted once with the
largest candidate, and every candidate is scored from a prefix of that
ensemble. Per-fold metrics are stored as soon as a fold is done, so a rerun
after a stop skips finished folds instead of refitting them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import presets
from ..ml import modeling as M
from ..ml import trees as T
from ..operators import evaluation
from ..operators.splits import grouped_folds
from ..sources.stages import StageStore
from ..sources.tables import input_signature
from .modeling import PARALLEL_FITS, fit_concurrently
from .stage_score import summarize_folds
from .study import Study


def evenly_spaced_trees(low: int = presets.TUNE_TREE_RANGE[0], high: int = presets.TUNE_TREE_RANGE[1],
                        count: int = presets.TUNE_CANDIDATES) -> list[int]:
    """`count` tree counts evenly spaced from low to high, rounded to integers."""
    return sorted({int(round(v)) for v in np.linspace(low, high, count)})


def _fold_metrics(spark: SparkSession, tables_dir: str, table: DataFrame, fold: int, candidates: Sequence[int],
                  spec: M.ModelSpec) -> DataFrame:
    train = M.with_class_weight(table.where(F.col("fold") != fold), spec.positive_weight)
    held = table.where(F.col("fold") == fold)
    categorical, numeric = M.model_inputs("counts")
    model = M.build_pipeline(categorical, numeric, spec).fit(train)
    shared = spark.sparkContext.broadcast(T.to_payload(M.load_ensemble(spark, model.stages[-1])))
    encoded = PipelineModel(stages=model.stages[:-1]).transform(held).select(
        "qo", vector_to_array("features").alias("features"))
    margins = encoded.mapInPandas(T.margin_batches(shared, list(candidates), ["qo"]), "qo int, trees int, log_odds double")
    preds = margins.withColumn("pred_1", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("log_odds"))))
    preds = preds.withColumn("pred_class", (F.col("pred_1") > 0.5).cast("int"))
    cls = evaluation.class_metrics(preds, "qo", F.col("pred_class"), ["trees"])
    auc = evaluation.roc_auc(preds, "qo", "pred_1", ["trees"]).select(
        "trees", F.lit("roc_auc").alias("metric"), F.col("auc").alias("estimate"))
    return cls.unionByName(auc).withColumn("fold", F.lit(fold))


def tune_conversion_model(spark: SparkSession, tables_dir: str, trees: Sequence[int] | None = None,
                          folds: int = presets.N_FOLDS, iteration: str = "tune",
                          parallel_fits: int = PARALLEL_FITS) -> DataFrame:
    """Mean, count and standard error of accuracy, sens, spec and AUC per tree count over grouped folds.

    `best` marks the candidate with the highest mean sensitivity (ties: fewer trees).
    """
    candidates = sorted(trees) if trees else evenly_spaced_trees()
    spec = M.ModelSpec(trees=max(candidates))
    store = StageStore.for_inputs(spark, tables_dir)
    study = Study(spark, tables_dir)
    levels = study.kept_levels()
    table = M.labelled_table(study, "counts", levels).where(F.col("side") == "train")
    table = store.save(grouped_folds(table, "account_id", folds), f"tune/{iteration}/rows")
    # Folds fitted on other inputs, or for other candidates, aren't reused.
    inputs = hashlib.sha1(input_signature(spark, tables_dir).encode()).hexdigest()[:12]
    tag = "-".join([inputs, str(folds), *map(str, candidates)])

    def run_fold(fold):
        name = f"tune/{iteration}/{tag}/fold={fold}"
        if not store.exists(name):
            store.save(_fold_metrics(spark, tables_dir, table, fold, candidates, spec), name)

    fit_concurrently([lambda f=fold: run_fold(f) for fold in range(folds)], parallel_fits)
    per_fold = None
    for fold in range(folds):
        part = store.load(f"tune/{iteration}/{tag}/fold={fold}")
        per_fold = part if per_fold is None else per_fold.unionByName(part)
    summary = summarize_folds(per_fold, "trees")
    sens = summary.where(F.col("metric") == "sens").withColumn(
        "_r", F.row_number().over(Window.orderBy(F.desc_nulls_last("mean"), F.asc("trees"))))
    best_trees = sens.where(F.col("_r") == 1).select("trees").first()
    best = best_trees["trees"] if best_trees else None
    out = summary.withColumn("best", F.coalesce(F.col("trees") == F.lit(best), F.lit(False)))
    return store.save(out.select(F.col("trees").cast("int"), "metric", "mean", "n", "std_err", "best"),
                      f"tune/{iteration}/{tag}/summary")


def tune_conversion_model_small(spark: SparkSession, tables_dir: str,
                                trees: Sequence[int] = presets.SMALL_TREE_COUNTS) -> DataFrame:
    """`tune_conversion_model` for ensembles of up to 100 trees, as a routine check over all ten folds."""
    return tune_conversion_model(spark, tables_dir, trees, iteration="small")
