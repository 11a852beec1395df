"""Classifier evaluation as aggregates: confusion cells, report, exact and binned ROC AUC.

Every metric reduces rows to per-score or per-cell counts first (a partial
aggregate), so only a handful of rows per group reach the final step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.functions.expressions import at_risk_flag, safe_ratio

CELLS = [(0, 0), (0, 1), (1, 0), (1, 1)]


def fact_outcomes(fact: DataFrame) -> DataFrame:
    """Fact rows with a 0/1 prediction, their actual label and the version that scored them."""
    return (fact.where(F.col("predicted_risk").isin(0, 1))
            .select("model_version", at_risk_flag().alias("actual"),
                    F.col("predicted_risk").alias("predicted")))


def cell_counts(df: DataFrame, actual: str = "actual", predicted: str = "predicted",
                group_cols: tuple[str, ...] = ()) -> DataFrame:
    """tn, fp, fn, tp per group in one aggregate (empty cells are 0)."""
    a, p = F.col(actual), F.col(predicted)
    aggs = [F.count_if((a == x) & (p == y)).alias(name)
            for (x, y), name in zip(CELLS, ("tn", "fp", "fn", "tp"))]
    return df.groupBy(*group_cols).agg(*aggs)


def confusion_matrix(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Four rows, one per (actual, predicted) cell, zeros included."""
    cells = cell_counts(df, actual, predicted)
    entries = [F.struct(F.lit(x).alias("actual"), F.lit(y).alias("predicted"), F.col(name).alias("row_count"))
               for (x, y), name in zip(CELLS, ("tn", "fp", "fn", "tp"))]
    return cells.select(F.explode(F.array(*entries)).alias("c")).select("c.*")


def classification_report(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means.

    An undefined ratio is 0, as in the usual classification report.
    """
    c = cell_counts(df, actual, predicted)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    p0, r0 = safe_ratio(tn, tn + fn), safe_ratio(tn, tn + fp)
    p1, r1 = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn)
    f0, f1 = safe_ratio(2 * p0 * r0, p0 + r0), safe_ratio(2 * p1 * r1, p1 + r1)
    s0, s1 = tn + fp, fn + tp
    total = s0 + s1
    metrics = c.select(p0.alias("p0"), r0.alias("r0"), f0.alias("f0"), p1.alias("p1"), r1.alias("r1"),
                       f1.alias("f1"), s0.alias("s0"), s1.alias("s1"), total.alias("n"),
                       safe_ratio(tn + tp, total).alias("acc"))

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("long").alias("support"))

    m = {k: F.col(k) for k in ("p0", "r0", "f0", "p1", "r1", "f1", "s0", "s1", "n", "acc")}
    w0, w1 = safe_ratio(m["s0"], m["n"]), safe_ratio(m["s1"], m["n"])
    rows = [
        row("0", m["p0"], m["r0"], m["f0"], m["s0"]),
        row("1", m["p1"], m["r1"], m["f1"], m["s1"]),
        row("accuracy", F.lit(None), F.lit(None), m["acc"], m["n"]),
        row("macro avg", (m["p0"] + m["p1"]) / 2, (m["r0"] + m["r1"]) / 2, (m["f0"] + m["f1"]) / 2, m["n"]),
        row("weighted avg", m["p0"] * w0 + m["p1"] * w1, m["r0"] * w0 + m["r1"] * w1,
            m["f0"] * w0 + m["f1"] * w1, m["n"]),
    ]
    return metrics.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def roc_auc(df: DataFrame, label: str = "actual", score: str = "score",
            group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Exact area under the ROC curve per group, ties counting one half.

    Rows are first reduced to (group, score) -> positives, negatives; the
    area is then sum(pos * (neg below + neg tied / 2)) / (P * N), with the
    running negative count taken over the distinct scores of each group.
    Null when a group lacks either class.
    """
    per_score = df.groupBy(*group_cols, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"))
    w = Window.partitionBy(*group_cols).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    return _auc_from_ranked(ranked, group_cols)


def _auc_from_ranked(ranked: DataFrame, group_cols) -> DataFrame:
    agg = ranked.groupBy(*group_cols).agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_below").cast("double") + F.col("neg") / 2.0))
        .alias("pairs"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("pairs") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return agg.select(*group_cols, "positives", "negatives", auc.alias("roc_auc"))


def approx_roc_auc(df: DataFrame, label: str = "actual", score: str = "probability",
                   bins: int = 1 << 16) -> DataFrame:
    """ROC AUC over scores in [0, 1] rounded onto a fixed grid of ``bins`` cells.

    The grid bounds the work after the partial aggregate to ``bins`` rows
    whatever the number of rows or distinct scores; only pairs whose scores
    fall in one cell are counted as ties, which bounds the error.
    """
    binned = df.select(F.col(label).alias("label"),
                       F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).alias("cell"))
    per_cell = binned.groupBy("cell").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"))
    w = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_cell.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    return _auc_from_ranked(ranked, ())


def model_performance_by_version(fact: DataFrame) -> DataFrame:
    """Per stored model version: confusion cells, precision, recall and exact AUC."""
    outcomes = fact_outcomes(fact)
    cells = cell_counts(outcomes, group_cols=("model_version",))
    auc = (roc_auc(outcomes, "actual", "predicted", ("model_version",))
           .select(F.col("model_version").alias("_auc_version"), "roc_auc"))
    joined = cells.join(auc, cells["model_version"].eqNullSafe(auc["_auc_version"]), "left")
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    return joined.select("model_version", "tp", "fp", "tn", "fn",
                         safe_ratio(tp, tp + fp).alias("precision"),
                         safe_ratio(tp, tp + fn).alias("recall"), "roc_auc")
