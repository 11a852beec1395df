"""Risk model properties: encoding, weights, predictions, versions and evaluation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskmart.functions.expressions import at_risk_flag
from riskmart.operators import bronze, evaluate
from riskmart.operators import model as M
from riskmart.plans import queries, training
from riskmart.schemas import CATEGORY_FIELDS
from riskmart.session import fresh_dir
from riskmart.sources import tables as tb


@pytest.fixture(scope="module")
def trained(spark, sf001):
    lf, sr = tb.landed_files(spark, sf001), tb.score_records(spark, sf001)
    registry = training.ModelRegistry(spark, fresh_dir(spark, "model-tests"))
    model, test = training.train_risk_model(bronze.training_set(lf, sr), registry)
    return model, test, registry


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return bronze.clean_bronze(tb.landed_files(spark, sf001), tb.score_records(spark, sf001))


def test_registry_row_and_held_out_quality(spark, trained):
    model, _, registry = trained
    row = model.registry_row
    assert len(row["model_version"]) == 12 and int(row["model_version"], 16) >= 0
    assert row["features"] == ["Gender", "RaceEthnicity", "ParentalEducation", "LunchType", "TestPreparationCourse"]
    assert row["roc_auc"] > 0.55
    assert 0 <= row["at_risk_precision"] <= 1 and 0 < row["at_risk_recall"] <= 1
    assert registry.version_of(model.path) == model.version
    assert registry.latest()["model_version"] == model.version


def test_equal_models_get_equal_versions(spark, trained):
    model, _, registry = trained
    again = training.ModelRegistry(spark, fresh_dir(spark, "model-copy"))
    version, _ = again.save(registry.load(model.version))
    assert version == model.version


def test_predictions_are_plausible_and_depend_only_on_the_fields(spark, trained, clean):
    model, _, _ = trained
    scored = M.score_rows(model.model, clean)
    stats = scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("predicted_risk").isin(0, 1)).alias("bad"),
                       F.avg("predicted_risk").alias("rate")).first()
    assert stats["n"] == clean.count() and stats["bad"] == 0
    assert 0.01 < stats["rate"] < 0.6
    per_tuple = scored.groupBy(*CATEGORY_FIELDS).agg(F.countDistinct("probability").alias("k"))
    assert per_tuple.where("k > 1").count() == 0
    assert scored.where((F.col("probability") > 0.5) != (F.col("predicted_risk") == 1)).count() == 0


def test_unseen_values_do_not_fail(spark, trained):
    model, _, _ = trained
    # A made-up row with values never seen in training.
    row = spark.createDataFrame([(1, 1, "nonbinary", "group Z", "doctorate", "brunch", "maybe")],
                                "landing_id long, line_no long, " + ", ".join(f"{c} string" for c in CATEGORY_FIELDS))
    out = M.score_rows(model.model, row).first()
    assert out["predicted_risk"] in (0, 1)


def test_one_hot_layout(spark, sf0001):
    rows = bronze.training_set(tb.landed_files(spark, sf0001), tb.score_records(spark, sf0001))
    levels = M.one_hot_levels(rows)
    width = levels.count()
    encoded = M.one_hot_encode(rows, levels)
    assert encoded.where(F.size("active") != 5).count() == 0
    assert encoded.where(F.col("width") != width).count() == 0
    assert encoded.where(F.array_sort("active") != F.col("active")).count() == 0
    # A made-up row outside the fitting set: unseen values set no position.
    other = spark.createDataFrame([(0, 0, "unseen-gender-x", "group A", "unseen-level-y", "standard", "none")],
                                  "landing_id long, line_no long, " + ", ".join(f"{c} string" for c in CATEGORY_FIELDS))
    active = M.one_hot_encode(other, levels).first()["active"]
    assert len(active) == 3
    per_field = levels.groupBy("field").agg(F.min("position").alias("lo"), F.max("position").alias("hi")).collect()
    spans = sorted((r["lo"], r["hi"]) for r in per_field)
    assert spans[0][0] == 0 and spans[-1][1] == width - 1


def test_class_weights_balance_the_labels(spark, sf0001):
    rows = bronze.training_set(tb.landed_files(spark, sf0001), tb.score_records(spark, sf0001))
    weights = M.class_weights(M.stratified_split(rows).where("split = 'train'")).collect()
    totals = [r["weight"] * r["train_rows"] for r in weights]
    assert len(weights) == 2 and abs(totals[0] - totals[1]) < 1e-6


def test_binned_auc_is_close_to_exact(spark, trained, clean):
    model, _, _ = trained
    scored = M.score_rows(model.model, clean).select(at_risk_flag().alias("actual"), "probability")
    exact = evaluate.roc_auc(scored, "actual", "probability").first()
    approx = evaluate.approx_roc_auc(scored, "actual", "probability").first()
    assert (approx["positives"], approx["negatives"]) == (exact["positives"], exact["negatives"])
    assert abs(approx["roc_auc"] - exact["roc_auc"]) <= 0.005


def test_exact_auc_against_pairs(spark):
    # Made-up scores with ties across classes.
    data = [(1, 0.9), (1, 0.5), (1, 0.5), (0, 0.5), (0, 0.1), (0, 0.7), (1, 0.1)]
    df = spark.createDataFrame(data, "actual int, score double")
    pos = [s for y, s in data if y == 1]
    neg = [s for y, s in data if y == 0]
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(evaluate.roc_auc(df).first()["roc_auc"] - pairs) < 1e-12
    assert evaluate.roc_auc(df.where("actual = 1")).first()["roc_auc"] is None


def test_each_level_has_one_feature_and_unseen_values_have_none(spark):
    rows = [(k, k, "female" if k % 2 else "male", "group A", "college", "standard", "none", k % 2) for k in range(40)]
    names = ["landing_id", "line_no", *CATEGORY_FIELDS, M.LABEL]
    train = spark.createDataFrame(rows, names).withColumn(M.LABEL, F.col(M.LABEL).cast("double")).withColumn("weight", F.lit(1.0))
    model = M.fit_forest(train, numTrees=3, minInstancesPerNode=1)
    assert model.stages[-1].numFeatures == 6
    assert model.stages[-1].featureImportances.toArray()[:2].sum() > 0.99
    unseen = spark.createDataFrame([(1, 1, "x", "x", "x", "x", "x")], names[:-1])
    assert model.transform(unseen).first()["features"].numNonzeros() == 0


def test_the_forest_is_fitted_on_the_given_tables_although_a_model_is_known(spark, sf0001, monkeypatch):
    rows = [(k, k, "x" if k % 2 else "y", "x", "x", "x", "x", float(k % 2), 1.0) for k in range(40)]
    old = M.fit_forest(spark.createDataFrame(rows, ["landing_id", "line_no", *CATEGORY_FIELDS, M.LABEL, "weight"]), numTrees=3, minInstancesPerNode=1)
    monkeypatch.setitem(queries._MODELS, sf0001, training.TrainedModel(old, "old", "old", {}))
    got = queries.train_forest(spark, sf0001).collect()
    genders = {r[0] for r in queries.training_set(spark, sf0001).select(CATEGORY_FIELDS[0]).distinct().collect()}
    assert {r["level"] for r in got if r["feature"] == "Gender"} <= genders | {None} and len(got) > 6
    assert abs(sum(r["importance"] for r in got) - 1) < 1e-6 and got[0]["model_version"] != "old"
