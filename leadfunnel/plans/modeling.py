"""Model jobs: fit, evaluate, explain, compare and apply the conversion model.

Training always fits. Every other job that needs the model loads that of the
latest training run, or fits one if the inputs have changed since.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.errors import UnsupportedOperationException
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import presets
from ..functions.scalars import round_score
from ..ml import calibration as C
from ..ml import modeling as M
from ..ml import trees as T
from ..operators import evaluation, ordered, reshape
from ..sources.external import csv_scan, csv_sink
from ..sources.stages import StageStore
from .study import SCORING, Study

VARIANTS = (("counts", "counts"), ("binary", "binary"), ("any_activity", "any_activity"), ("base", "none"))
VARIANT_METRICS = "runs/variants/metrics"
MANIFEST = "number int, model string"
# Model fits submitted at once; each fit runs many small jobs, so a few share the cluster well.
PARALLEL_FITS = 4


def _metrics(preds: DataFrame, by=()) -> DataFrame:
    cls = evaluation.class_metrics(preds, "qo", F.col("pred_class"), by)
    auc = evaluation.roc_auc(preds, "qo", "pred_1", by).select(*by, F.lit("roc_auc").alias("metric"),
                                                               F.col("auc").alias("estimate"))
    return cls.unionByName(auc)


def train_conversion_model(spark: SparkSession, tables_dir: str, trees: int = presets.DEFAULT_TREES,
                           iteration: str = "counts") -> DataFrame:
    """Fit boosted trees on the training side of the count features and report test predictions.

    The model (with its levels), the test predictions and the test metrics are
    stored under the iteration id.
    """
    spec = M.ModelSpec(trees=trees)
    trained = M.fit_model(spark, tables_dir, "counts", spec)
    store = StageStore.for_inputs(spark, tables_dir)
    preds = store.save(M.test_predictions(spark, tables_dir, trained), f"runs/{iteration}/test_predictions")
    store.save(_metrics(preds), f"runs/{iteration}/test_metrics")
    return preds


def train_with_early_stopping(spark: SparkSession, tables_dir: str, patience: int = presets.STOP_AFTER,
                              max_trees: int = presets.DEFAULT_TREES, iteration: str = "early_stopping") -> DataFrame:
    """Fit the conversion model until more trees stop helping on held-out accounts, and report the loss after each tree.

    `kept` marks the number of trees that the stored model has. Its test
    predictions and metrics are stored under the iteration id.
    """
    trained, losses = M.fit_until_no_better(spark, tables_dir, f"runs/{iteration}/model", patience, max_trees)
    store = StageStore.for_inputs(spark, tables_dir)
    preds = store.save(M.test_predictions(spark, tables_dir, trained), f"runs/{iteration}/test_predictions")
    store.save(_metrics(preds), f"runs/{iteration}/test_metrics")
    return losses.orderBy("trees")


def feature_importance(spark: SparkSession, tables_dir: str, trees: int = presets.DEFAULT_TREES,
                       top: int = presets.IMPORTANCE_TOP) -> DataFrame:
    """Each encoded feature's share of the model's split gain, ranked, with the top ten flagged."""
    spec = M.ModelSpec(trees=trees)
    trained = M.load_or_fit(spark, tables_dir, "counts", spec)
    values = trained.model.stages[-1].featureImportances.toArray()
    total = float(values.sum()) or 1.0
    names = trained.names(M.training_rows(spark, tables_dir, "counts", spec))
    rows = [(name, float(v) / total) for name, v in zip(names, values)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("top10", F.col("rank") <= F.lit(top))


def _numeric_grid(train: DataFrame, numeric, points: int) -> list[tuple[str, list[float]]]:
    """Values to try per numeric column: 0 and 1 if it has only two values (NULL is one), else evenly spaced ones."""
    ends = train.agg(*[f(F.col(c).cast("double")).alias(f"{name}_{c}") for c in numeric
                       for name, f in (("lo", F.min), ("hi", F.max))],
                     *[F.bool_or(F.col(c).isNull()).alias(f"null_{c}") for c in numeric]).first()
    spans = {c: (ends[f"lo_{c}"], ends[f"hi_{c}"]) for c in numeric if ends[f"lo_{c}"] is not None}
    inner = train.agg(*[F.coalesce(F.bool_or((F.col(c) > lo) & (F.col(c) < hi)), F.lit(False)).alias(c)
                        for c, (lo, hi) in spans.items()]).first() if spans else {}
    grid = []
    for c, (lo, hi) in spans.items():
        two = not inner[c] and (lo != hi) != ends[f"null_{c}"]
        grid.append((c, [0.0, 1.0] if two else sorted({float(v) for v in np.linspace(lo, hi, points)})))
    return grid


def _forced_predictions(spark: SparkSession, trained: M.TrainedModel, train: DataFrame,
                        groups: list[tuple[list[int], np.ndarray]], summed: bool) -> DataFrame:
    """Predictions over the training rows with each group of encoded features forced to each of its choices."""
    *steps, gbt = trained.model.stages
    shared = spark.sparkContext.broadcast(T.to_payload(M.load_ensemble(spark, gbt)))
    encoded = PipelineModel(stages=steps).transform(train).select(vector_to_array("features").alias("features"))
    return encoded.mapInPandas(T.dependence_batches(shared, groups, summed), "feature int, choice int, pred_1 double, rows long")


def partial_dependence_numeric(spark: SparkSession, tables_dir: str, trees: int = presets.DEFAULT_TREES,
                               points: int = presets.PD_GRID_POINTS) -> DataFrame:
    """Mean predicted conversion over training rows with each numeric feature forced to each grid value.

    A row with a NULL value per feature holds the unweighted mean over its grid.
    """
    spec = M.ModelSpec(trees=trees)
    trained = M.load_or_fit(spark, tables_dir, "counts", spec)
    train = M.training_rows(spark, tables_dir, "counts", spec)
    grid, names = _numeric_grid(train, trained.numeric, points), trained.names(train)
    groups = [([names.index(c)], np.array(values)[:, None]) for c, values in grid]
    sums = _forced_predictions(spark, trained, train, groups, summed=True).groupBy("feature", "choice").agg(
        (F.sum("pred_1") / F.sum("rows")).alias("mean_pred"))
    lookup = spark.createDataFrame([(i, k, c, v) for i, (c, values) in enumerate(grid) for k, v in enumerate(values)],
                                   "feature int, choice int, name string, value double")
    means = sums.join(F.broadcast(lookup), ["feature", "choice"]).select(F.col("name").alias("feature"), "value", "mean_pred")
    overall = means.groupBy("feature").agg(F.avg("mean_pred").alias("mean_pred")).select(
        "feature", F.lit(None).cast("double").alias("value"), "mean_pred")
    return means.unionByName(overall)


# The encoder's name for missing and unseen levels.
UNKNOWN = "__unknown"


def partial_dependence_categorical(spark: SparkSession, tables_dir: str,
                                   trees: int = presets.DEFAULT_TREES) -> DataFrame:
    """Mean and quartiles of predicted conversion with each categorical feature forced to each observed level."""
    spec = M.ModelSpec(trees=trees)
    trained = M.load_or_fit(spark, tables_dir, "counts", spec)
    train = M.training_rows(spark, tables_dir, "counts", spec)
    levels = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("f"), F.col(c).cast("string").alias("v")) for c in trained.categorical])).alias("_l")
    ).select("_l.f", "_l.v").distinct().collect()
    names, groups, labels = trained.names(train), [], []
    for i, c in enumerate(trained.categorical):
        slots = [k for k, name in enumerate(names) if name.startswith(f"{c}=")]
        seen = sorted((r.v for r in levels if r.f == c), key=lambda v: (v is None, v or ""))
        places = [slots.index(names.index(f"{c}={UNKNOWN if v is None else v}")) for v in seen]
        groups.append((slots, np.eye(len(slots))[places]))
        labels += [(i, k, c, v) for k, v in enumerate(seen)]
    preds = _forced_predictions(spark, trained, train, groups, summed=False)
    key = ["feature", "choice"]
    q = ordered.exact_quantiles(preds, "pred_1", [0.25, 0.5, 0.75], by=key)
    quart = q.groupBy(*key).agg(*[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(n)
                                  for p, n in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])
    means = preds.groupBy(*key).agg(F.avg("pred_1").alias("mean_pred"))
    lookup = spark.createDataFrame(labels, "feature int, choice int, name string, level string")
    return means.join(quart, key).join(F.broadcast(lookup), key).select(
        F.col("name").alias("feature"), "level", "mean_pred", "q25", "q50", "q75")


def _new_cohort_scores(study: Study, trained: M.TrainedModel) -> DataFrame:
    """The new cohort's rows with their label so far and their unrounded probability."""
    scored = trained.score(study.feature_table("counts", trained.levels)).select("opportunity_id", "contact_id", "pred_1")
    keys = study.spine().select("account_id", "opportunity_id", "contact_id", "lead_id", "qo")
    return keys.join(scored, ["opportunity_id", "contact_id"], "inner")


def backtest_new_cohort(spark: SparkSession, tables_dir: str, trees: int = presets.DEFAULT_TREES) -> DataFrame:
    """How well the fitted model does on opportunities created after the training snapshot, beside the test side.

    Eight rows: four metrics for `data` = test and new, with the rows and positives of each set. An estimate
    is NULL where the set lacks the rows it needs.
    """
    trained = M.load_or_fit(spark, tables_dir, "counts", M.ModelSpec(trees=trees))
    new = _new_cohort_scores(Study(spark, tables_dir, SCORING), trained).withColumn(
        "pred_class", (F.col("pred_1") > 0.5).cast("int"))
    sets = {"test": M.test_predictions(spark, tables_dir, trained), "new": new}
    store, out = StageStore.for_inputs(spark, tables_dir), None
    for name, preds in sets.items():
        preds = store.save(preds.select("opportunity_id", "contact_id", "qo", "pred_1", "pred_class"), f"runs/backtest/{name}")
        rows = _metrics(preds).select(
            F.lit(name).alias("data"), "metric", "estimate", preds.select(F.count(F.lit(1))).scalar().alias("n"),
            preds.select(F.count_if(F.col("qo") == 1)).scalar().alias("positives"))
        out = rows if out is None else out.unionByName(rows)
    return out


def score_new_cohort(spark: SparkSession, tables_dir: str, trees: int = presets.DEFAULT_TREES) -> DataFrame:
    """Score each new-cohort lead with the stored model, using the levels stored with it.

    Features are rebuilt from current versions, without the snapshot-day
    limit, for opportunities created after the snapshot.
    """
    trained = M.load_or_fit(spark, tables_dir, "counts", M.ModelSpec(trees=trees))
    out = _new_cohort_scores(Study(spark, tables_dir, SCORING), trained).select(
        "account_id", "opportunity_id", "contact_id", "lead_id", round_score(F.col("pred_1"), 4).alias("lead_probability"))
    return StageStore.for_inputs(spark, tables_dir).save(out, "scores/new_cohort")


def calibrated_scores(spark: SparkSession, tables_dir: str, trees: int = presets.DEFAULT_TREES) -> DataFrame:
    """The share of leads that converted at each test score, and the probability that the score stands for.

    Training weighs converted rows more, so raw scores run too high. The
    calibration is stored with the model, and `calibrated_new_cohort` applies it.
    """
    spec = M.ModelSpec(trees=trees)
    trained = M.load_or_fit(spark, tables_dir, "counts", spec)
    store = StageStore.for_inputs(spark, tables_dir)
    version = store.new_version(M.calibration_name("counts", spec), M.model_signature(spark, tables_dir, "counts", spec))
    outcomes = C.outcomes_by_score(M.test_predictions(spark, tables_dir, trained))
    outcomes.write.parquet(f"{version}/outcomes")
    outcomes = spark.read.parquet(f"{version}/outcomes")
    model = C.fit_calibration(outcomes)
    model.save(f"{version}/model")
    store.complete(version)
    return C.calibrate(model, outcomes, "score")


def calibrated_new_cohort(spark: SparkSession, tables_dir: str, trees: int = presets.DEFAULT_TREES) -> DataFrame:
    """Each new-cohort lead's chance to convert in percent, by the calibration stored with the model."""
    spec = M.ModelSpec(trees=trees)
    trained = M.load_or_fit(spark, tables_dir, "counts", spec)
    store, name = StageStore.for_inputs(spark, tables_dir), M.calibration_name("counts", spec)
    if not store.is_current(name, M.model_signature(spark, tables_dir, "counts", spec)):
        calibrated_scores(spark, tables_dir, trees)
    model = IsotonicRegressionModel.load(f"{store.current(name)}/model")
    scored = C.calibrate(model, _new_cohort_scores(Study(spark, tables_dir, SCORING), trained))
    return scored.select("account_id", "opportunity_id", "contact_id", "lead_id", F.col("pred_1").alias("score"),
                         F.round(F.col("calibrated") * 100, 1).alias("percent"))


def fit_concurrently(tasks, parallel_fits: int = PARALLEL_FITS):
    """Run independent fits from a bounded pool of threads.

    Each boosting round is a chain of small Spark jobs, so one fit leaves most
    of the cluster idle; submitting a few fits at once keeps it busy. Results
    come back in the order of the tasks.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
        return list(pool.map(lambda task: task(), tasks))


def variant_predictions(spark: SparkSession, tables_dir: str, trees: int = presets.DEFAULT_TREES,
                        parallel_fits: int = PARALLEL_FITS) -> DataFrame:
    """Test predictions of every model variant, tagged by model."""
    spec = M.ModelSpec(trees=trees)
    fitted = fit_concurrently([lambda v=variant: M.load_or_fit(spark, tables_dir, v, spec) for _, variant in VARIANTS],
                              parallel_fits)
    out = None
    for (model_name, _), trained in zip(VARIANTS, fitted):
        preds = M.test_predictions(spark, tables_dir, trained).withColumn("model", F.lit(model_name))
        out = preds if out is None else out.unionByName(preds)
    return StageStore.for_inputs(spark, tables_dir).save(out, "runs/variants/test_predictions")


def compare_model_iterations(spark: SparkSession, tables_dir: str, trees: int = presets.DEFAULT_TREES,
                             parallel_fits: int = PARALLEL_FITS) -> DataFrame:
    """Test metrics of the model variants, ranked per metric (ties share the lower rank).

    The metrics are stored by model, with a manifest of the models and the
    model-by-metric table as CSV.
    """
    preds = variant_predictions(spark, tables_dir, trees, parallel_fits)
    store = StageStore.for_inputs(spark, tables_dir)
    stored = store.save(_metrics(preds, ["model"]), VARIANT_METRICS, partition_by=["model"])
    manifest = store.new_version("runs/variants/manifest")
    csv_sink(spark.createDataFrame([(i, name) for i, (name, _) in enumerate(VARIANTS, 1)], MANIFEST).coalesce(1), manifest)
    wide = stored.groupBy("model").pivot("metric", ["accuracy", "sens", "spec", "roc_auc"]).agg(F.first("estimate"))
    csv_sink(wide, store.new_version("runs/variants/metrics_csv"))
    store.save(model_curves(preds), "runs/variants/curves")
    return compare_listed_models(spark, tables_dir, manifest)


def compare_listed_models(spark: SparkSession, tables_dir: str, manifest: str) -> DataFrame:
    """Rank the models that a manifest lists by their stored test metrics; only their metrics are read.

    The manifest is a CSV file with a header and the columns number and model;
    rows without a model are skipped. Ties share the lower rank.
    """
    listed = csv_scan(spark, manifest, MANIFEST).where(F.col("model") > "").select("model")
    metrics = StageStore.for_inputs(spark, tables_dir).load(VARIANT_METRICS).join(listed, "model", "left_semi")
    best_first = Window.partitionBy("metric").orderBy(F.desc("estimate"))
    return metrics.select("model", "metric", "estimate", F.rank().over(best_first).cast("int").alias("rank"))


def model_curves(preds: DataFrame) -> DataFrame:
    roc = evaluation.roc_curve(preds, "qo", "pred_1", ["model"])
    lift = evaluation.lift_curve(preds, "qo", "pred_1", ["model"]).select("model", "threshold", "pct_tested", "lift")
    return roc.join(lift, ["model", "threshold"], "left").select(
        "model", "threshold", "sensitivity", "specificity", "pct_tested", "lift")


def compare_model_curves(spark: SparkSession, tables_dir: str, trees: int = presets.DEFAULT_TREES) -> DataFrame:
    """ROC and lift curves of every model variant on its test side, stacked and tagged by model."""
    return model_curves(variant_predictions(spark, tables_dir, trees))


# Trees of the routine model, which a cluster fits in about a minute.
ROUTINE_TREES = 100


def train_routine_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`train_conversion_model` with few enough trees for a daily run."""
    return train_conversion_model(spark, tables_dir, ROUTINE_TREES, "routine")


def routine_early_stopping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`train_with_early_stopping` with at most as many trees as the routine model, stopping after 20 that don't help."""
    return train_with_early_stopping(spark, tables_dir, 20, ROUTINE_TREES, "routine_early_stopping")


def routine_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`compare_model_iterations` with as many trees per variant as the routine model."""
    return compare_model_iterations(spark, tables_dir, ROUTINE_TREES)


def routine_model_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`compare_model_curves` with as many trees per variant as the routine model."""
    return compare_model_curves(spark, tables_dir, ROUTINE_TREES)


def routine_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`feature_importance` of the routine model."""
    return feature_importance(spark, tables_dir, ROUTINE_TREES)


def routine_dependence_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`partial_dependence_numeric` of the routine model."""
    return partial_dependence_numeric(spark, tables_dir, ROUTINE_TREES)


def routine_dependence_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`partial_dependence_categorical` of the routine model."""
    return partial_dependence_categorical(spark, tables_dir, ROUTINE_TREES)


def score_new_cohort_routinely(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`score_new_cohort` with the routine model."""
    return score_new_cohort(spark, tables_dir, ROUTINE_TREES)


def routine_calibrated_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`calibrated_scores` of the routine model."""
    return calibrated_scores(spark, tables_dir, ROUTINE_TREES)


def routine_calibrated_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`calibrated_new_cohort` with the routine model."""
    return calibrated_new_cohort(spark, tables_dir, ROUTINE_TREES)


def routine_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`backtest_new_cohort` of the routine model."""
    return backtest_new_cohort(spark, tables_dir, ROUTINE_TREES)


def _independent_terms(gram: np.ndarray, tol: float = 1e-9) -> list[int]:
    """Indices of terms that are not constant-equivalent or linear combinations of earlier kept terms."""
    kept: list[int] = []
    for j in range(gram.shape[0]):
        if not kept:
            if gram[j, j] > 0:
                kept.append(j)
            continue
        g = gram[np.ix_(kept, kept)]
        b = gram[kept, j]
        coef = np.linalg.lstsq(g, b, rcond=None)[0]
        residual = gram[j, j] - b @ coef
        if residual > tol * max(gram[j, j], 1.0):
            kept.append(j)
    return kept


def logistic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression of conversion on seven activity-type counts, with standard errors and p-values.

    Terms that are constant or linear combinations of earlier terms get NULL
    fields; the rest are fitted by MLlib's binomial GLM (IRLS).
    """
    study = Study(spark, tables_dir)
    ev = study.enriched_events()
    types = presets.LOGISTIC_ACTIVITY_TYPES
    cells = [(f"x_{t}", F.col("activity_type_id") == F.lit(t)) for t in types]
    counts = reshape.count_cells(ev, ["lead_id", "opportunity_id"], cells)
    labels = study.lead_pairs().select("lead_id", "opportunity_id", F.col("qo").cast("double").alias("y"))
    rows = counts.join(labels, ["lead_id", "opportunity_id"], "inner").cache()
    xs = [f"x_{t}" for t in types]
    terms = ["intercept"] + xs
    cols = [F.lit(1.0)] + [F.col(x).cast("double") for x in xs]
    sums = rows.agg(*[F.sum(a * b).alias(f"g{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols)
                      if j >= i]).first()
    k = len(cols)
    gram = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            gram[i, j] = gram[j, i] = float(sums[f"g{i}_{j}"] or 0.0)
    kept = _independent_terms(gram)
    kept_x = [terms[i] for i in kept if i > 0]
    result = {t: (None, None, None, None) for t in terms}
    if kept_x and 0 in kept:
        data = VectorAssembler(inputCols=kept_x, outputCol="features").transform(rows)
        glm = GeneralizedLinearRegression(family="binomial", link="logit", labelCol="y", maxIter=100, tol=1e-10,
                                          regParam=0.0).fit(data)
        est = list(glm.coefficients) + [glm.intercept]
        try:
            s = glm.summary
            errors = zip(s.coefficientStandardErrors, s.tValues, s.pValues)
            inference = [tuple(float(v) for v in e) for e in errors]
        except UnsupportedOperationException:
            # The weighted normal equations were singular (for example perfect
            # separation), so the information matrix has no inverse.
            inference = [(None, None, None)] * len(est)
        for name, b, extra in zip(kept_x + ["intercept"], est, inference):
            result[name] = (float(b), *extra)
    rows.unpersist()
    data = [(t, *result[t]) for t in terms]
    return spark.createDataFrame(data, "term string, estimate double, std_error double, z double, p_value double")
