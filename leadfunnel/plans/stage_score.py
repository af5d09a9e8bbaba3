"""Evaluation jobs on a deterministic funnel score.

The score of an opportunity is the share of the seven funnel stage dates it
has reached; the label is whether it converted. Because the score needs no
model, these jobs exercise the evaluation operators with an exact answer,
and give a baseline that any learned model should beat.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation, ordered
from ..sources.tables import read_table

STAGES = tuple(f"stage{i}_date" for i in range(7))
CANDIDATES = (0.25, 0.5, 0.75)
METRICS = ("accuracy", "sens", "spec")


def funnel_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per opportunity with a PSL date: y (converted) and score (share of stages reached)."""
    sd = read_table(spark, tables_dir, "stage_dates").where(F.col("psl_date").isNotNull())
    reached = reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in STAGES])
    return sd.select("opportunity_id", "psl_date", F.col("qo_date").isNotNull().cast("int").alias("y"),
                     (reached / F.lit(float(len(STAGES)))).alias("score"))


def class_metrics(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Accuracy, sensitivity and specificity of the funnel score at the threshold."""
    s = funnel_scores(spark, tables_dir)
    return evaluation.class_metrics(s, "y", F.col("score") >= F.lit(threshold))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve of the funnel score, ties counting one half."""
    return evaluation.roc_auc(funnel_scores(spark, tables_dir), "y", "score")


def confusion_matrix(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """The two-by-two table of label against predicted class, empty cells as 0."""
    s = funnel_scores(spark, tables_dir)
    return evaluation.confusion_matrix(s, "y", F.col("score") >= F.lit(threshold))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensitivity and specificity at every distinct score, with the two end points."""
    return evaluation.roc_curve(funnel_scores(spark, tables_dir), "y", "score")


def lift_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent tested, percent of conversions found and lift at every distinct score."""
    return evaluation.lift_curve(funnel_scores(spark, tables_dir), "y", "score")


def score_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linearly interpolated quartiles of the score per label value."""
    q = ordered.exact_quantiles(funnel_scores(spark, tables_dir), "score", [0.25, 0.5, 0.75], by=["y"])
    return q.groupBy("y").agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(name)
          for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])


def fold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (candidate threshold, fold, metric): the metric on that fold.

    Folds are the PSL day of month modulo 10; each candidate predicts 1 when
    the score reaches it. One aggregation computes every candidate at once.
    """
    s = funnel_scores(spark, tables_dir).withColumn("fold", F.pmod(F.dayofmonth("psl_date"), F.lit(10)))
    y = F.col("y")
    aggs = [F.count(F.lit(1)).alias("_n"), F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg")]
    for i, c in enumerate(CANDIDATES):
        pred = F.col("score") >= F.lit(c)
        aggs += [F.count_if(pred & (y == 1)).alias(f"_tp{i}"), F.count_if(~pred & (y == 0)).alias(f"_tn{i}")]
    per_fold = s.groupBy("fold").agg(*aggs)
    rows = None
    for i, c in enumerate(CANDIDATES):
        block = per_fold.select(
            F.lit(c).alias("candidate"), "fold",
            F.try_divide((F.col(f"_tp{i}") + F.col(f"_tn{i}")).cast("double"), F.col("_n")).alias("accuracy"),
            F.try_divide(F.col(f"_tp{i}").cast("double"), F.col("_pos")).alias("sens"),
            F.try_divide(F.col(f"_tn{i}").cast("double"), F.col("_neg")).alias("spec"))
        rows = block if rows is None else rows.unionByName(block)
    return rows.unpivot(["candidate", "fold"], list(METRICS), "metric", "estimate")


def summarize_folds(folds: DataFrame, candidate: str = "candidate") -> DataFrame:
    """Mean, count and standard error over folds with a value, per (candidate, metric)."""
    kept = folds.where(F.col("estimate").isNotNull())
    out = kept.groupBy(candidate, "metric").agg(F.avg("estimate").alias("mean"), F.count(F.lit(1)).alias("n"),
                                                F.stddev_samp("estimate").alias("_sd"))
    return out.select(candidate, "metric", "mean", "n",
                      F.when(F.col("n") >= 2, F.col("_sd") / F.sqrt("n")).alias("std_err"))


def cv_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, count and standard error of fold metrics per candidate threshold."""
    return summarize_folds(fold_metrics(spark, tables_dir))


def select_within_loss(spark: SparkSession, tables_dir: str, metric: str = "sens", pct: float = 2.0) -> DataFrame:
    """The simplest candidate (largest threshold) whose mean is within `pct` percent of the best."""
    summary = cv_summary(spark, tables_dir).where(F.col("metric") == metric)
    best = summary.select(F.max("mean")).scalar()
    loss = F.try_divide(F.lit(100.0) * (best - F.col("mean")), best)
    scored = summary.withColumn("loss", F.when(best != 0, loss))
    chosen = scored.where(F.col("loss") <= F.lit(pct)).orderBy(F.desc("candidate")).limit(1)
    one = summary.agg(F.count(F.lit(1)).alias("_k")).select(F.lit(1).alias("_j"))
    picked = chosen.select(F.lit(1).alias("_j"), "candidate", "mean", "loss")
    return one.join(picked, "_j", "left").select("candidate", "mean", "loss")
