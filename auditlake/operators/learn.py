"""Learned estimates for open findings: overdue risk and days to close.

Models are trained with Spark MLlib on closed findings (distributed gradient-boosted
trees).  Features come from the finding, its audit and its manual node; the closing
date, the open flag and the last-update time (which follows the closing) are never
used.  A fifth of the labelled rows, chosen by a hash of the finding's id, is held out to
report quality.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import SQLTransformer, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.dates import parse_date_text
from auditlake.functions.flags import is_open_flag
from auditlake.sources.workspace import materialize

CATEGORICAL = ("severity_n", "audit_type", "node_type")
NUMERIC = (
    "planned_days", "has_planned_days", "created_year", "created_month", "created_dow",
    "title_len", "action_len", "budget_hours_f", "has_budget", "has_guideline",
)


def finding_features(issue: DataFrame, auditing: DataFrame, guideline: DataFrame) -> DataFrame:
    """One row per finding with its dates, labels' raw inputs and model features."""
    audits = auditing.select(F.col("id").alias("auditing_id"), "audit_type", "budget_hours")
    nodes = guideline.select(F.col("id").alias("guideline_id"), "node_type").dropDuplicates(["guideline_id"])
    created = parse_date_text("created_when")
    due = parse_date_text("due_date")
    planned = F.datediff(due, created)
    return (
        issue.join(audits.dropDuplicates(["auditing_id"]), "auditing_id", "left")
        .join(nodes, "guideline_id", "left")
        .select(
            "id",
            "is_open",
            created.alias("created"),
            due.alias("due"),
            parse_date_text("closed_date").alias("closed"),
            F.coalesce(F.lower(F.trim("severity")), F.lit("unknown")).alias("severity_n"),
            F.coalesce("audit_type", F.lit("unknown")).alias("audit_type"),
            F.coalesce("node_type", F.lit("unknown")).alias("node_type"),
            F.coalesce(planned, F.lit(-1)).cast("double").alias("planned_days"),
            planned.isNotNull().cast("double").alias("has_planned_days"),
            F.coalesce(F.year(created), F.lit(0)).cast("double").alias("created_year"),
            F.coalesce(F.month(created), F.lit(0)).cast("double").alias("created_month"),
            F.coalesce(F.dayofweek(created), F.lit(0)).cast("double").alias("created_dow"),
            F.coalesce(F.length("finding_title"), F.lit(0)).cast("double").alias("title_len"),
            F.coalesce(F.length("action_description"), F.lit(0)).cast("double").alias("action_len"),
            F.coalesce("budget_hours", F.lit(-1.0)).cast("double").alias("budget_hours_f"),
            F.col("budget_hours").isNotNull().cast("double").alias("has_budget"),
            F.col("guideline_id").isNotNull().cast("double").alias("has_guideline"),
        )
    )


def _feature_stages(target_type: str):
    """A category becomes the mean label of its training rows, drawn to the overall mean
    where rows are few, so any number of categories fits into the trees' bins."""
    indexed, encoded, means = ([f"{c}_{part}" for c in CATEGORICAL] for part in ("ix", "encoded", "mean"))
    # Encoded columns are still marked as categories; computed ones are plain numbers.
    numbers = ", ".join(f"{e} + 0D AS {m}" for e, m in zip(encoded, means, strict=True))
    return [
        StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexed, handleInvalid="keep"),
        TargetEncoder(inputCols=indexed, outputCols=encoded, targetType=target_type, handleInvalid="keep", smoothing=20.0),
        SQLTransformer(statement=f"SELECT *, {numbers} FROM __THIS__"),
        VectorAssembler(inputCols=means + list(NUMERIC), outputCol="features"),
    ]


def _split(labelled: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Training and held-out rows; a finding is always on the same side."""
    held_out = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(5)) == 0
    return labelled.where(~held_out), labelled.where(held_out)


@dataclass
class Scored:
    scores: DataFrame
    holdout_metric: float
    baseline_metric: float | None = None


def predict_overdue(features: DataFrame, seed: int = 7) -> Scored:
    """P(closed after due date) for open findings with a due date; held-out ROC AUC."""
    features = materialize(features, "finding-features")
    labelled = features.where(F.col("created").isNotNull() & F.col("due").isNotNull() & F.col("closed").isNotNull())
    labelled = labelled.withColumn("label", (F.col("closed") > F.col("due")).cast("double"))
    train, test = _split(labelled, seed)
    gbt = GBTClassifier(maxIter=40, maxDepth=4, seed=seed, maxBins=64)
    model = Pipeline(stages=_feature_stages("binary") + [gbt]).fit(train)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(model.transform(test))
    scored = features.where(is_open_flag("is_open") & F.col("due").isNotNull())
    out = model.transform(scored).select("id", vector_to_array("probability")[1].alias("p_overdue"))
    return Scored(out, auc)


def estimate_close_days(features: DataFrame, seed: int = 7) -> Scored:
    """Days to close for open findings; held-out mean absolute error and the MAE of
    predicting the training median."""
    features = materialize(features, "finding-features")
    labelled = features.where(F.col("created").isNotNull() & F.col("closed").isNotNull()).withColumn(
        "label", F.datediff("closed", "created").cast("double")
    )
    train, test = _split(labelled, seed)
    gbt = GBTRegressor(maxIter=40, maxDepth=3, seed=seed, maxBins=64, lossType="absolute")
    model = Pipeline(stages=_feature_stages("continuous") + [gbt]).fit(train)
    predicted = model.transform(test).withColumn("prediction", F.greatest(F.col("prediction"), F.lit(0.0)))
    mae = RegressionEvaluator(metricName="mae").evaluate(predicted)
    median = train.agg(F.percentile("label", 0.5)).first()[0]
    baseline = test.agg(F.avg(F.abs(F.col("label") - F.lit(median)))).first()[0]
    scored = features.where(is_open_flag("is_open") & F.col("created").isNotNull())
    out = model.transform(scored).select("id", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_days"))
    return Scored(out, mae, baseline)
