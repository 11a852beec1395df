"""Risk model steps: split, class weights, one-hot layout, forest pipeline, scoring.

The model reads only the five category fields, so a prediction is a
function of one 5-tuple of text. Scoring therefore reduces rows to their
distinct tuples (a partial aggregate whose size is bounded by the category
vocabulary, not the row count), runs the forest on those, and joins the
scores back, instead of evaluating 300 trees on every row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.operators.numbering import number_rows
from riskmart.schemas import CATEGORY_FIELDS
from riskmart.session import written

LABEL = "is_at_risk"
SEED = 42
TEST_FRACTION = 0.2

# Forest settings: 300 trees, depth at most 6, at least 5 rows per leaf, seed 42.
FOREST_PARAMS = dict(numTrees=300, maxDepth=6, minInstancesPerNode=5, featureSubsetStrategy="sqrt",
                     impurity="gini", seed=SEED)
# Execution settings only: more tree nodes per pass over the data, and node ids
# cached with the rows instead of re-walking every tree on each pass.
FOREST_EXECUTION = dict(maxMemoryInMB=1024, cacheNodeIds=True)

# Most rows that a fit reads, as the forest's work and the levels on the driver grow with them. Of more, a share is drawn by hash.
FIT_ROWS = 2_000_000
# Scored field combinations up to this size are sent to all tasks. Beyond it each is copied, so that a common one is no hot key.
BROADCAST_BYTES = 64 << 20
SALTS = 32

# Upper bits of the hash by which the rows of a split are counted.
SPLIT_BITS = 16

# Stands in for a missing category so that "missing" is a level of its own.
MISSING_LEVEL = "\u0000missing"


def test_quota(n: F.Column, fraction: float = TEST_FRACTION) -> F.Column:
    """floor(fraction * n + 0.5) rows of a label go to the test part."""
    return F.floor(F.lit(fraction) * n + F.lit(0.5)).cast("long")


def stratified_split(training: DataFrame, seed: int = SEED, fraction: float = TEST_FRACTION) -> DataFrame:
    """Label every row `train` or `test`; each label sends exactly its quota to test.

    Rows are ordered within their label by a seeded hash of (landing_id,
    line_no), which looks random against landing and line order and does
    not depend on partitioning; the first quota rows of each label are test.
    Rows are not sorted for it: counts by the upper bits of the hash show where a label's quota ends, and
    only the few rows there are ranked. ``training`` holds no row twice. It is read three times, so it should be a stored table.
    """
    place = F.struct(F.xxhash64(F.lit(seed), "landing_id", "line_no").alias("hash"),
                     *[c for c in training.columns if c != LABEL])
    placed = training.withColumn("_place", place).withColumn("_range", F.shiftright("_place.hash", 64 - SPLIT_BITS))
    ranges = placed.groupBy(LABEL, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    of_label = Window.partitionBy(LABEL)
    ends = (ranges.withColumn("_quota", test_quota(F.sum("_rows").over(of_label), fraction))
            .withColumn("_rank", F.col("_quota") + F.col("_rows") - F.sum("_rows").over(of_label.orderBy("_range")))
            .where("_rank between 1 and _rows").select(LABEL, "_range", "_rank"))
    ranked = placed.join(F.broadcast(ends), [LABEL, "_range"]).select(
        LABEL, "_rank", "_place", F.row_number().over(of_label.orderBy("_place")).alias("_row"))
    last = written(ranked.where("_row = _rank").select(LABEL, F.col("_place").alias("_last")), "split")
    tested = F.coalesce(F.col("_place") <= F.col("_last"), F.lit(False))
    return (placed.join(F.broadcast(last), LABEL, "left").withColumn("split", F.when(tested, "test").otherwise("train"))
            .select(*training.columns, "split"))


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weights: (all train rows) / (2 * rows of the label), one row per label."""
    counts = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("train_rows"))
    total = F.sum("train_rows").over(Window.partitionBy())
    return counts.select(F.col(LABEL).cast("int").alias(LABEL), "train_rows",
                         (total.cast("double") / (F.lit(2.0) * F.col("train_rows"))).alias("weight"))


def class_balance(training: DataFrame) -> DataFrame:
    return training.agg(
        F.count_if(F.col(LABEL) == 0).alias("not_at_risk"),
        F.count_if(F.col(LABEL) == 1).alias("at_risk")).select(
        "not_at_risk", "at_risk",
        F.try_divide(F.col("at_risk").cast("double"), (F.col("not_at_risk") + F.col("at_risk")).cast("double"))
        .alias("at_risk_rate"))


def one_hot_levels(fitting: DataFrame, fields=CATEGORY_FIELDS) -> DataFrame:
    """Indicator positions: per field its distinct values by code point, null last.

    Output (field, value, position, width). Free text makes the vocabulary
    open-ended, so positions come from the distributed numbering rather
    than a single-task window.
    """
    frames = []
    for order, c in enumerate(fields):
        frames.append(fitting.select(F.lit(order).alias("field_order"), F.lit(c).alias("field"),
                                     F.col(c).alias("value")).distinct())
    levels = reduce(lambda a, b: a.unionByName(b), frames)
    positioned = number_rows(levels, [F.col("field_order"), F.col("value").asc_nulls_last()], "position", start=0)
    width = positioned.count()
    return positioned.withColumn("position", F.col("position").cast("int")).withColumn("width", F.lit(width).cast("int"))


def one_hot_encode(rows: DataFrame, levels: DataFrame, fields=CATEGORY_FIELDS) -> DataFrame:
    """active = ascending positions of each row's five values; unseen values set nothing."""
    width = int(levels.agg(F.max("width")).first()[0] or 0)
    out = rows.select("landing_id", "line_no", *fields)
    for c in fields:
        lv = levels.where(F.col("field") == c).select(F.col("value").alias(f"_v_{c}"),
                                                      F.col("position").alias(f"_p_{c}"))
        out = out.join(lv, out[c].eqNullSafe(lv[f"_v_{c}"]), "left").drop(f"_v_{c}")
    active = F.sort_array(F.array_compact(F.array(*[F.col(f"_p_{c}") for c in fields])))
    return out.select("landing_id", "line_no", active.alias("active"), F.lit(width).alias("width"))


def _text_cols():
    return [f"{c}_text" for c in CATEGORY_FIELDS]


def risk_pipeline(**forest_overrides) -> Pipeline:
    """Missing-as-level -> StringIndexer -> OneHotEncoder -> VectorAssembler -> forest.

    Indexing keeps unseen values in an extra slot that one-hot encoding
    drops, so a value never seen in training encodes as all zeros.
    """
    fill = ", ".join(f"coalesce({c}, '{MISSING_LEVEL}') AS {c}_text" for c in CATEGORY_FIELDS)
    params = dict(FOREST_PARAMS)
    params.update(FOREST_EXECUTION)
    params.update(forest_overrides)
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {fill} FROM __THIS__"),
        StringIndexer(inputCols=_text_cols(), outputCols=[f"{c}_idx" for c in CATEGORY_FIELDS],
                      handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORY_FIELDS],
                      outputCols=[f"{c}_vec" for c in CATEGORY_FIELDS], dropLast=True),
        VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORY_FIELDS], outputCol="features"),
        RandomForestClassifier(labelCol=LABEL, featuresCol="features", weightCol="weight", **params),
    ])


def weighted_train_rows(split: DataFrame, max_rows: int = FIT_ROWS) -> DataFrame:
    """Train rows with their balanced class weight, in a fixed partitioning and order.

    Of more than ``max_rows`` rows, about as many are drawn by a seeded hash of their key. Weights count all rows.
    A fixed partition count and in-partition order make the seeded fit
    repeatable on the same rows.
    """
    train = split.where(F.col("split") == "train")
    weights = written(class_weights(train), "weights")
    rows = weights.agg(F.sum("train_rows")).first()[0] or 0
    if rows > max_rows:
        share = F.pmod(F.xxhash64(F.lit(SEED + 1), "landing_id", "line_no"), F.lit(1 << 20))
        train = train.where(share < int((1 << 20) * max_rows / rows))
    n = int(split.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (train.join(F.broadcast(weights.select(LABEL, "weight")), LABEL)
            .select("landing_id", "line_no", *CATEGORY_FIELDS, F.col(LABEL).cast("double").alias(LABEL), "weight")
            .repartition(n, "landing_id", "line_no")
            .sortWithinPartitions("landing_id", "line_no"))


def fit_forest(train_rows: DataFrame, **forest_overrides) -> PipelineModel:
    return risk_pipeline(**forest_overrides).fit(train_rows)


def score_rows(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """rows + probability (of class 1) + predicted_risk (1 exactly when probability > 0.5).

    The forest runs once per distinct 5-tuple of category text, and its scores are joined back null-safely. The
    measured size of the scored tuples decides whether they are broadcast.
    """
    tuples = rows.select(*CATEGORY_FIELDS).distinct()
    scored = model.transform(tuples).select(
        *[F.col(c).alias(f"_s_{c}") for c in CATEGORY_FIELDS],
        vector_to_array("probability")[1].alias("probability"))
    scored = written(scored, "probabilities")
    text = reduce(lambda a, b: a + b, [F.coalesce(F.octet_length(f"_s_{c}"), F.lit(0)) for c in CATEGORY_FIELDS])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in CATEGORY_FIELDS])
    if (scored.agg(F.sum(text + 64)).first()[0] or 0) <= BROADCAST_BYTES:
        joined = rows.join(F.broadcast(scored), same, "left")
    else:
        scored = scored.withColumn("_s_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        salted = rows.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int"))
        joined = salted.join(scored, same & (F.col("_salt") == F.col("_s_salt")), "left").drop("_salt", "_s_salt")
    return (joined.drop(*[f"_s_{c}" for c in CATEGORY_FIELDS])
            .withColumn("predicted_risk", (F.col("probability") > 0.5).cast("int")))
