"""Data-quality checks of the warehouse, each returning its violations as rows.

Parquet enforces neither NOT NULL, UNIQUE nor FOREIGN KEY, so every rule is
a job: one aggregate per table, grouped where a key must be counted. The
checks back the audit that gates every publish.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.functions.expressions import match_key
from riskmart.schemas import (
    CATEGORY_MAX_LENGTH,
    DEMOGRAPHIC_FIELDS,
    INTERVENTION_FIELDS,
    INTERVENTION_NEEDED_MAX_LENGTH,
    MODEL_VERSION_MAX_LENGTH,
    PLAUSIBLE_RATE,
    SOURCE_FILE_MAX_LENGTH,
    UUID_PATTERN,
)
from riskmart.session import ROWS_AT_ONCE, tasks_for

NOT_NULL_RULES = [
    ("dim_demographics", list(DEMOGRAPHIC_FIELDS)),
    ("dim_interventions", list(INTERVENTION_FIELDS)),
    ("fact_student_scores", ["batch_id", "load_date"]),
]

LENGTH_RULES = [
    ("dim_demographics", "gender", CATEGORY_MAX_LENGTH["gender"]),
    ("dim_demographics", "race_ethnicity", CATEGORY_MAX_LENGTH["race_ethnicity"]),
    ("dim_demographics", "parental_education", CATEGORY_MAX_LENGTH["parental_education"]),
    ("dim_interventions", "lunch_type", CATEGORY_MAX_LENGTH["lunch_type"]),
    ("dim_interventions", "test_preparation_course", CATEGORY_MAX_LENGTH["test_preparation_course"]),
    ("fact_student_scores", "source_file", SOURCE_FILE_MAX_LENGTH),
    ("fact_student_scores", "model_version", MODEL_VERSION_MAX_LENGTH),
    ("at_risk_report", "intervention_needed", INTERVENTION_NEEDED_MAX_LENGTH),
]

# Tables with a row per student or more. Their keys hardly repeat, so they are dealt out before they are counted.
GROWING_TABLES = ("fact_student_scores", "at_risk_report")

DIMENSIONS = {
    "demographics": ("dim_demographics", "demographic_id", DEMOGRAPHIC_FIELDS),
    "interventions": ("dim_interventions", "intervention_id", INTERVENTION_FIELDS),
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _stack(wide: DataFrame, entries: list[tuple[dict, str]], value_name: str) -> DataFrame:
    """Turn one wide aggregate row into one row per entry (fixed labels + a value column)."""
    structs = []
    for labels, column in entries:
        fields = [F.lit(v).alias(k) for k, v in labels.items()]
        structs.append(F.struct(*fields, F.col(column).cast("long").alias(value_name)))
    return wide.select(F.explode(F.array(*structs)).alias("e")).select("e.*")


def _wanted(table: str, only: set[str] | None) -> bool:
    return only is None or table in only


def check_not_null(tables: dict[str, DataFrame], only: set[str] | None = None) -> DataFrame:
    """Nulls in the columns that must always be filled; one row per column, zeros included."""
    frames = []
    for table, cols in NOT_NULL_RULES:
        if not _wanted(table, only):
            continue
        wide = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(_stack(wide, [({"table_name": table, "column_name": c}, c) for c in cols], "null_rows"))
    return _union(frames) if frames else _empty_like(tables, ["table_name", "column_name"], "null_rows")


def _empty_like(tables: dict[str, DataFrame], label_cols: list[str], value_col: str) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    schema = ", ".join(f"{c} string" for c in label_cols) + f", {value_col} bigint"
    return spark.createDataFrame([], schema)


def _key_counts(df: DataFrame, key_cols: list, table: str, key_name: str) -> DataFrame:
    keyed = df.select(*[k.alias(f"k{i}") for i, k in enumerate(key_cols)])
    keyed = keyed.dropna()
    if table in GROWING_TABLES:
        keyed = keyed.repartition(tasks_for(df, ROWS_AT_ONCE), *keyed.columns)
    counts = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.count_if(F.col("n") > 1).alias("duplicated_values"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).alias("excess_rows"),
    ).select(F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name"),
             F.col("duplicated_values").cast("long"), F.col("excess_rows").cast("long"))


def check_unique(tables: dict[str, DataFrame], only: set[str] | None = None) -> DataFrame:
    """Surrogate keys and natural (match) keys that are not unique; one row per key."""
    rules = [
        ("dim_demographics", [F.col("demographic_id")], "demographic_id"),
        ("dim_demographics", [match_key(c) for c in DEMOGRAPHIC_FIELDS], ",".join(DEMOGRAPHIC_FIELDS)),
        ("dim_interventions", [F.col("intervention_id")], "intervention_id"),
        ("dim_interventions", [match_key(c) for c in INTERVENTION_FIELDS], ",".join(INTERVENTION_FIELDS)),
        ("fact_student_scores", [F.col("student_id")], "student_id"),
        ("at_risk_report", [F.col("log_id")], "log_id"),
    ]
    frames = [_key_counts(tables[t], keys, t, name) for t, keys, name in rules if _wanted(t, only)]
    if not frames:
        return _empty_like(tables, ["table_name", "key_name"], "duplicated_values").withColumn(
            "excess_rows", F.lit(0).cast("long"))
    return _union(frames)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null fact keys that have no dimension row, with the fact rows holding each."""
    fact = tables["fact_student_scores"]
    frames = []
    for column, (dim_table, id_col, _) in (("demographic_id", DIMENSIONS["demographics"]),
                                           ("intervention_id", DIMENSIONS["interventions"])):
        ids = tables[dim_table].select(F.col(id_col).alias(column))
        orphans = (fact.select(column).where(F.col(column).isNotNull())
                   .join(ids, column, "left_anti")
                   .groupBy(column).agg(F.count(F.lit(1)).alias("fact_rows")))
        frames.append(orphans.select(F.lit(column).alias("column_name"),
                                     F.col(column).alias("missing_id"), "fact_rows"))
    return _union(frames)


def check_domains(tables: dict[str, DataFrame], only: set[str] | None = None) -> DataFrame:
    """Text longer than its declared length, and batch ids not in UUID form."""
    frames = []
    by_table: dict[str, list[tuple[str, int]]] = {}
    for table, column, limit in LENGTH_RULES:
        if _wanted(table, only):
            by_table.setdefault(table, []).append((column, limit))
    if not by_table:
        return (_empty_like(tables, ["table_name", "column_name", "rule"], "violations")
                .select("table_name", "column_name", "rule", F.lit(None).cast("int").alias("max_length"),
                        "violations"))
    for table, rules in by_table.items():
        aggs = [F.count_if(F.length(column) > limit).alias(f"len_{column}") for column, limit in rules]
        entries = [({"table_name": table, "column_name": column, "rule": "max_length"}, f"len_{column}")
                   for column, _ in rules]
        if table == "fact_student_scores":
            aggs.append(F.count_if(F.col("batch_id").isNotNull() & ~F.col("batch_id").rlike(UUID_PATTERN))
                        .alias("uuid_batch_id"))
            entries.append(({"table_name": table, "column_name": "batch_id", "rule": "uuid"}, "uuid_batch_id"))
        frames.append(_stack(tables[table].agg(*aggs), entries, "violations"))
    limits = {(t, c): n for t, c, n in LENGTH_RULES}
    limit_col = F.lit(None).cast("int")
    for (t, c), n in limits.items():
        limit_col = F.when((F.col("table_name") == t) & (F.col("column_name") == c)
                           & (F.col("rule") == "max_length"), F.lit(n)).otherwise(limit_col)
    return _union(frames).select("table_name", "column_name", "rule",
                                 limit_col.alias("max_length"), "violations")


def check_predictions(fact: DataFrame) -> DataFrame:
    """Predictions are 0 or 1 on every row, at a plausible at-risk rate."""
    valid = F.col("predicted_risk").isin(0, 1)
    low, high = PLAUSIBLE_RATE
    return (fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(~F.coalesce(valid, F.lit(False))).alias("invalid"),
        F.avg(F.when(valid, F.col("predicted_risk"))).alias("positive_rate"))
        .withColumn("passed", F.coalesce(
            (F.col("fact_rows") > 0) & (F.col("invalid") == 0)
            & (F.col("positive_rate") > low) & (F.col("positive_rate") < high), F.lit(False))))


def warehouse_audit(tables: dict[str, DataFrame], only: set[str] | None = None) -> DataFrame:
    """All checks together, one row per check target, with a pass or fail each.

    ``only`` limits the audit to checks on the named tables.
    """
    not_null = check_not_null(tables, only).select(
        F.lit("not_null").alias("check_name"), "table_name",
        F.col("column_name").alias("target"), F.col("null_rows").alias("violations"))
    unique = check_unique(tables, only).select(
        F.lit("unique").alias("check_name"), "table_name",
        F.col("key_name").alias("target"), F.col("excess_rows").alias("violations"))
    fact = tables["fact_student_scores"]
    fk_frames = []
    for column, (dim_table, id_col, _) in (("demographic_id", DIMENSIONS["demographics"]),
                                           ("intervention_id", DIMENSIONS["interventions"])):
        if not _wanted("fact_student_scores", only):
            continue
        ids = tables[dim_table].select(F.col(id_col).alias(column)).distinct()
        missing = (fact.select(column).where(F.col(column).isNotNull())
                   .join(ids, column, "left_anti").agg(F.count(F.lit(1)).alias("violations")))
        fk_frames.append(missing.select(F.lit("foreign_key").alias("check_name"),
                                        F.lit("fact_student_scores").alias("table_name"),
                                        F.lit(column).alias("target"), "violations"))
    domain = check_domains(tables, only).select(
        F.lit("domain").alias("check_name"), "table_name",
        F.col("column_name").alias("target"), "violations")
    return (_union([not_null, unique, *fk_frames, domain])
            .withColumn("violations", F.col("violations").cast("long"))
            .withColumn("passed", F.col("violations") == 0))


def _member_groups(dim: DataFrame, id_col: str, fields) -> DataFrame:
    keys = [match_key(c).alias(f"key_{i}") for i, c in enumerate(fields)]
    return (dim.select(F.col(id_col).alias("member_id"), *keys)
            .dropna(subset=[f"key_{i}" for i in range(len(fields))])
            .groupBy(*[f"key_{i}" for i in range(len(fields))])
            .agg(F.count(F.lit(1)).alias("members"),
                 F.sort_array(F.collect_list("member_id")).alias("member_ids"))
            .where(F.col("members") > 1)
            .select(F.array(*[f"key_{i}" for i in range(len(fields))]).alias("key_values"),
                    "members", "member_ids"))


def duplicate_members(dim_demographics: DataFrame, dim_interventions: DataFrame) -> DataFrame:
    """Natural keys held by more than one member of a dimension.

    A dimension stays small (one row per distinct member), so the ids of a
    duplicate group are collected into one list.
    """
    frames = []
    for name, dim in (("demographics", dim_demographics), ("interventions", dim_interventions)):
        _, id_col, fields = DIMENSIONS[name]
        frames.append(_member_groups(dim, id_col, fields).select(F.lit(name).alias("dimension"), "*"))
    return _union(frames)


def merge_map(dim: DataFrame, id_col: str, fields) -> DataFrame:
    """old_id -> survivor_id for every member sharing a match key with a smaller id."""
    keys = [match_key(c) for c in fields]
    w = Window.partitionBy(*[f"key_{i}" for i in range(len(fields))])
    return (dim.select(F.col(id_col).alias("old_id"), *[k.alias(f"key_{i}") for i, k in enumerate(keys)])
            .dropna()
            .withColumn("survivor_id", F.min("old_id").over(w))
            .where(F.col("old_id") != F.col("survivor_id"))
            .select("old_id", "survivor_id"))


def member_merge_map(dim_demographics: DataFrame, dim_interventions: DataFrame) -> DataFrame:
    """Each merged-away member mapped to the smallest id of its duplicate group."""
    frames = []
    for name, dim in (("demographics", dim_demographics), ("interventions", dim_interventions)):
        _, id_col, fields = DIMENSIONS[name]
        frames.append(merge_map(dim, id_col, fields).select(F.lit(name).alias("dimension"), "*"))
    return _union(frames)
