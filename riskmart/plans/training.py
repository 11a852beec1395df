"""Training job and model registry.

Training reads the training set, splits it, fits the forest on the train
part, evaluates on the test part, saves the fitted pipeline under a
content-derived version and appends one registry row. The version is 12
hex digits of SHA-256 over the saved model's content (indexer labels, tree
nodes with their statistics, parameters), without ids or timestamps, so
equal models get equal versions.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

import pyspark
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskmart.functions.expressions import any_of, below, floor_div, safe_ratio
from riskmart.operators import evaluate
from riskmart.operators import model as M
from riskmart.sources import fs
from riskmart.schemas import LABEL_DEFINITION, MODEL_FEATURE_NAMES
from riskmart.session import broadcast_if_small, written

REGISTRY_SCHEMA = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("spark_version", T.StringType()),
    T.StructField("training_rows", T.LongType()),
    T.StructField("test_rows", T.LongType()),
    T.StructField("at_risk_label_definition", T.StringType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("roc_auc", T.DoubleType()),
    T.StructField("at_risk_precision", T.DoubleType()),
    T.StructField("at_risk_recall", T.DoubleType()),
    T.StructField("model_path", T.StringType()),
])

UNKNOWN_VERSION = "unknown"

# Definitions of risk under discussion, with the scores of which one below the threshold is enough.
RISK_DEFINITIONS = {
    "MathScore < 50 OR ReadingScore < 50": ("math_score", "reading_score"),
    "MathScore < 50 OR ReadingScore < 50 OR WritingScore < 50": ("math_score", "reading_score", "writing_score"),
}


def content_version(spark: SparkSession, saved_path: str) -> str:
    """12 hex digits of SHA-256 over a saved pipeline's content.

    Reads every stage's data files (labels, tree nodes with impurity
    statistics) and parameter maps, but not per-tree metadata, which carries
    ids and timestamps; renders each row as JSON, and hashes the
    sorted rows. The model is bounded in size (trees x nodes), so the rows
    are combined in one aggregate.
    """
    parts = []
    for stage in fs.list_children(spark, f"{saved_path}/stages"):
        base = f"{saved_path}/stages/{stage}"
        meta = json.loads(spark.read.text(f"{base}/metadata").first()[0])
        kind = meta.get("class", "")
        params = json.dumps(meta.get("paramMap", {}), sort_keys=True)
        parts.append(spark.createDataFrame([(f"{stage.split('_', 1)[0]}|{kind}|{params}",)], "j string"))
        path = f"{base}/data"
        if fs.exists(spark, path):
            df = spark.read.parquet(path)
            parts.append(df.select(F.concat(F.lit(f"{stage.split('_', 1)[0]}|data|"),
                                            F.to_json(F.struct(*sorted(df.columns)))).alias("j")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    digest = union.agg(F.sha2(F.concat_ws("\n", F.sort_array(F.collect_list("j"))), 256)).first()[0]
    return digest[:12]


@dataclass
class TrainedModel:
    model: PipelineModel
    version: str
    path: str
    registry_row: dict


class ModelRegistry:
    """Saved models under ``<root>/<version>`` and an append-only registry table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.registry_path = f"{self.root}/_registry"

    def save(self, model: PipelineModel) -> tuple[str, str]:
        """Save the model, derive its version, and keep one copy per version."""
        staging = f"{self.root}/_staging-{uuid.uuid4().hex[:12]}"
        model.write().save(staging)
        version = content_version(self.spark, staging)
        final = f"{self.root}/{version}"
        if not fs.rename(self.spark, staging, final) and not fs.exists(self.spark, final):
            raise RuntimeError(f"could not store model {version}")
        return version, final

    def register(self, row: dict) -> None:
        self.spark.createDataFrame([row], REGISTRY_SCHEMA).coalesce(1).write.mode("append").parquet(self.registry_path)

    def entries(self) -> DataFrame:
        if not fs.exists(self.spark, self.registry_path):
            return self.spark.createDataFrame([], REGISTRY_SCHEMA)
        return self.spark.read.schema(REGISTRY_SCHEMA).parquet(self.registry_path)

    def latest(self) -> dict | None:
        rows = self.entries().orderBy(F.col("trained_at").desc()).limit(1).collect()
        return rows[0].asDict() if rows else None

    def load(self, version: str) -> PipelineModel:
        return PipelineModel.load(f"{self.root}/{version}")

    def version_of(self, model_path: str) -> str:
        """The version a refresh stamps: registered, else content hash, else 'unknown'."""
        path = model_path.rstrip("/")
        hits = self.entries().where(F.col("model_path") == path).select("model_version").limit(1).collect()
        if hits:
            return hits[0][0]
        if fs.exists(self.spark, f"{path}/stages"):
            try:
                return content_version(self.spark, path)
            except Exception:
                return UNKNOWN_VERSION
        return UNKNOWN_VERSION


def train_risk_model(training: DataFrame, registry: ModelRegistry, trained_at: dt.datetime | None = None,
                     **forest_overrides) -> tuple[TrainedModel, DataFrame]:
    """Split, fit, evaluate on held-out rows, save and register. Returns the model and its test rows."""
    split = M.stratified_split(written(training, "training"))
    train_rows = M.weighted_train_rows(split).checkpoint(eager=True)
    model = M.fit_forest(train_rows, **forest_overrides)
    test = split.where(F.col("split") == "test")
    roc_auc, precision, recall = _held_out_quality(model, split)
    sizes = split.groupBy("split").count().collect()
    size = {r["split"]: int(r["count"]) for r in sizes}
    version, path = registry.save(model)
    row = {
        "model_version": version,
        "trained_at": trained_at or dt.datetime.now(dt.timezone.utc),
        "spark_version": pyspark.__version__,
        "training_rows": size.get("train", 0),
        "test_rows": size.get("test", 0),
        "at_risk_label_definition": LABEL_DEFINITION,
        "features": list(MODEL_FEATURE_NAMES),
        "roc_auc": roc_auc,
        "at_risk_precision": precision,
        "at_risk_recall": recall,
        "model_path": path,
    }
    registry.register(row)
    return TrainedModel(model, version, path, row), test


def backtest(training: DataFrame, landed_files: DataFrame, cut: dt.datetime, **forest_overrides) -> DataFrame:
    """Fit on the landings exported before ``cut`` and measure the model on later ones, month by month.

    Shows whether a model ages. All earlier rows are fitted, and no later one. Months are those of UTC.
    """
    day = F.date_from_unix_date(floor_div(F.unix_micros("exported_at"), F.lit(86_400_000_000)).cast("int"))
    dated = written(training.join(broadcast_if_small(landed_files.select(
        "landing_id", (F.col("exported_at") < F.lit(cut)).alias("_earlier"), F.trunc(day, "month").alias("month"))), "landing_id"), "dated")
    earlier = dated.where("_earlier").withColumn("split", F.lit("train"))
    if earlier.isEmpty():
        raise ValueError(f"no training row was exported before {cut}")
    model = M.fit_forest(M.weighted_train_rows(earlier).checkpoint(eager=True), **forest_overrides)
    scored = written(M.score_rows(model, dated.where("not _earlier")).select(
        "month", F.col(M.LABEL).alias("actual"), "probability", F.col("predicted_risk").alias("predicted")), "scored")
    cells = evaluate.cell_counts(scored, group_cols=("month",))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return cells.join(evaluate.roc_auc(scored, "actual", "probability", ("month",)), "month").select(
        "month", (tp + fp + tn + fn).alias("lines"), (tp + fn).alias("at_risk"), (tp + fp).alias("predicted_at_risk"),
        safe_ratio(tp, tp + fp).alias("precision"), safe_ratio(tp, tp + fn).alias("recall"), "roc_auc")


def compare_definitions(lines: DataFrame, **forest_overrides) -> DataFrame:
    """Students at risk and the quality of a model, with and without the writing score in the definition of risk.

    ``lines`` are training rows with their scores. Each definition labels, splits, weights and evaluates on its own; no model is
    kept. Quality is null where all students have one label.
    """
    spark, rows, lines = lines.sparkSession, [], written(lines, "scored-lines")
    for definition, scores in RISK_DEFINITIONS.items():
        labelled = lines.withColumn(M.LABEL, F.when(any_of([below(c) for c in scores]), 1).otherwise(0))
        counts = M.class_balance(labelled).first()
        quality = (None, None, None)
        if counts.at_risk and counts.not_at_risk:
            split = M.stratified_split(labelled)
            model = M.fit_forest(M.weighted_train_rows(split).checkpoint(eager=True), **forest_overrides)
            quality = _held_out_quality(model, split)
        rows.append((definition, counts.at_risk + counts.not_at_risk, counts.at_risk, counts.at_risk_rate, *quality))
    return spark.createDataFrame(rows, "definition string, students long, at_risk long, at_risk_rate double, roc_auc double, "
                                       "at_risk_precision double, at_risk_recall double")


def _held_out_quality(model: PipelineModel, split: DataFrame) -> tuple[float | None, float, float]:
    """ROC AUC, precision and recall of the at-risk class on the test rows."""
    scored = M.score_rows(model, split.where(F.col("split") == "test")).select(
        F.col(M.LABEL).alias("actual"), "probability", F.col("predicted_risk").alias("predicted"))
    cells = evaluate.cell_counts(scored).first()
    auc = evaluate.roc_auc(scored, "actual", "probability").first()
    tp, fp, fn = cells["tp"], cells["fp"], cells["fn"]
    return auc["roc_auc"] if auc else None, tp / (tp + fp) if tp + fp else 0.0, tp / (tp + fn) if tp + fn else 0.0


def registry_frame(spark: SparkSession, row: dict) -> DataFrame:
    """The registry row of one training run, in the reported column order."""
    df = spark.createDataFrame([row], REGISTRY_SCHEMA)
    return df.select("model_version", "trained_at", "training_rows", "test_rows",
                     "at_risk_label_definition", "features", "roc_auc", "at_risk_precision", "at_risk_recall")


def forest_summary(spark: SparkSession, trained: TrainedModel) -> DataFrame:
    """Per encoded feature (field, level): its importance in the fitted forest.

    Slots follow the pipeline: each field's indexer labels in order (a value
    unseen in training has no slot).
    """
    indexer = trained.model.stages[1]
    forest = trained.model.stages[-1]
    importances = forest.featureImportances.toArray().tolist()
    rows, position = [], 0
    for field_name, labels in zip(MODEL_FEATURE_NAMES, indexer.labelsArray):
        for label in labels:
            value = None if label == M.MISSING_LEVEL else label
            weight = importances[position] if position < len(importances) else 0.0
            rows.append((trained.version, field_name, value, position, float(weight)))
            position += 1
    return spark.createDataFrame(
        rows, "model_version string, feature string, level string, position int, importance double")
