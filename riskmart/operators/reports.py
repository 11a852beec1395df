"""Reports over the warehouse: the education view, lineage, lookups, the at-risk log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.functions.expressions import below, match_key, ntz_literal, round_mean_of_three, trim_spaces
from riskmart.schemas import INTERVENTION_MESSAGE

EDUCATION_VIEW = "vw_performance_by_parent_education"


def fact_with_demographics(fact: DataFrame, dim_demographics: DataFrame) -> DataFrame:
    """Fact rows with the demographic attributes of their member; unmatched keys drop out."""
    dim = dim_demographics.select("demographic_id", "gender", "race_ethnicity", "parental_education")
    return (fact.select("student_id", "demographic_id", "math_score", "reading_score", "writing_score")
            .join(dim, "demographic_id")
            .select("student_id", "demographic_id", "gender", "race_ethnicity", "parental_education",
                    "math_score", "reading_score", "writing_score"))


# Students and mean score by education level, as a query over a fact and its demographic members. Levels match on text without
# outer spaces and case, and show their smallest spelling. The fact is first reduced to one row for each member. The
# mean of three scores is rounded half up to two decimals in whole numbers, so that no binary fraction moves it.
EDUCATION_REPORT = """
    WITH members AS (
        SELECT demographic_id, count(*) AS students, count(math_score + reading_score + writing_score) AS scored,
               200 * sum(CAST(math_score + reading_score + writing_score AS BIGINT)) AS points
        FROM {fact_student_scores} WHERE demographic_id IS NOT NULL GROUP BY demographic_id),
    levels AS (
        SELECT min(trim(parental_education)) AS parental_education, sum(students) AS total_students,
               sum(points) + 3 * sum(scored) AS parts, 6 * sum(scored) AS whole
        FROM members JOIN {dim_demographics} AS dim USING (demographic_id) GROUP BY lower(trim(parental_education)))
    SELECT parental_education, total_students,
           CASE WHEN whole > 0 THEN (parts - pmod(parts, whole)) DIV whole / 100D END AS average_overall_score
    FROM levels"""


def performance_by_education(fact: DataFrame, dim_demographics: DataFrame) -> DataFrame:
    """Per parental education level: students and mean overall score to two decimals."""
    return fact.sparkSession.sql(EDUCATION_REPORT, fact_student_scores=fact, dim_demographics=dim_demographics)


def batch_lookup(fact: DataFrame, batch_id: str) -> DataFrame:
    """Fact rows written by one load; batch ids compare ignoring letter case."""
    return (fact.where(F.lower(F.col("batch_id")) == F.lit(batch_id.lower()))
            .select("student_id", "batch_id", "load_date", "source_file", "model_version"))


def batch_lineage_summary(fact: DataFrame) -> DataFrame:
    """Per load (batch id in lower case, or null for pre-lineage rows): rows, times, files, versions.

    Distinct (batch, file) and (batch, version) pairs are reduced by their
    own aggregates before the lists are built, so each list holds distinct
    values only.
    """
    keyed = fact.select(F.lower("batch_id").alias("batch_id"), "load_date", "source_file",
                        "model_version", "predicted_risk")
    base = keyed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.min("load_date").alias("first_load"),
        F.max("load_date").alias("last_load"),
        F.count_if(F.col("predicted_risk") == 1).alias("predicted_at_risk"))

    def distinct_list(column: str, alias: str) -> DataFrame:
        return (keyed.where(F.col(column).isNotNull()).select("batch_id", column).distinct()
                .groupBy("batch_id").agg(F.sort_array(F.collect_list(column)).alias(alias))
                .withColumnRenamed("batch_id", f"_{alias}_batch"))

    files = distinct_list("source_file", "source_files")
    versions = distinct_list("model_version", "model_versions")
    empty = F.array().cast("array<string>")
    joined = (base
              .join(files, base["batch_id"].eqNullSafe(files["_source_files_batch"]), "left")
              .join(versions, base["batch_id"].eqNullSafe(versions["_model_versions_batch"]), "left"))
    return joined.select("batch_id", "fact_rows", "first_load", "last_load",
                         F.coalesce("source_files", empty).alias("source_files"),
                         F.coalesce("model_versions", empty).alias("model_versions"),
                         "predicted_at_risk")


def at_risk_candidates(fact: DataFrame) -> DataFrame:
    """Fact rows whose actual math or reading score is below 50 (nulls compare as false)."""
    return (fact.where(below("math_score") | below("reading_score"))
            .select("student_id", "math_score", "reading_score"))


def at_risk_log_rows(numbered: DataFrame, log_time) -> DataFrame:
    """Shape numbered candidates as at-risk log rows."""
    return numbered.select(
        "log_id",
        ntz_literal(log_time).alias("log_date"),
        "student_id", "math_score", "reading_score",
        F.lit(INTERVENTION_MESSAGE).alias("intervention_needed"))


def at_risk_trend(log: DataFrame) -> DataFrame:
    """Per day of the at-risk log: students in need, by subject, and the rows that repeated runs added.

    A student counts once a day, with the scores logged last. Rows without a date or student are left out.
    """
    latest = F.max_by(F.struct("math_score", "reading_score"), "log_id")
    students = (log.where("log_date is not null and student_id is not null").groupBy(F.to_date("log_date").alias("log_day"), "student_id")
                .agg(latest.alias("last"), F.count(F.lit(1)).alias("rows")))
    math, reading = below("last.math_score"), below("last.reading_score")
    return students.groupBy("log_day").agg(
        F.count(F.lit(1)).alias("students"), F.count_if(math & ~reading).alias("math_only"), F.count_if(reading & ~math).alias("reading_only"),
        F.count_if(math & reading).alias("both_subjects"), (F.sum("rows") - F.count(F.lit(1))).alias("repeated_rows"))


def stale_at_risk_entries(log: DataFrame, fact: DataFrame) -> DataFrame:
    """Log rows whose student key is gone (`missing`) or now holds other scores (`changed`)."""
    current = fact.select("student_id", F.col("math_score").alias("f_math"),
                          F.col("reading_score").alias("f_reading"), F.lit(True).alias("found"))
    joined = log.select("log_id", "student_id", "math_score", "reading_score").join(current, "student_id", "left")
    same = F.col("math_score").eqNullSafe(F.col("f_math")) & F.col("reading_score").eqNullSafe(F.col("f_reading"))
    reason = F.when(F.col("found").isNull(), F.lit("missing")).when(~same, F.lit("changed"))
    return (joined.select("log_id", "student_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def performance_by_intervention(fact: DataFrame, dim_interventions: DataFrame) -> DataFrame:
    """Per intervention (lunch type, preparation course): students, mean overall score, actual at-risk count.

    Members group on trimmed, case-insensitive text of both fields and are
    labelled by the smallest trimmed spelling pair. Like the education
    report, the fact is reduced per intervention_id first, so the text
    grouping only sees one row per member.
    """
    total = F.col("math_score") + F.col("reading_score") + F.col("writing_score")
    per_member = (fact.where(F.col("intervention_id").isNotNull())
                  .groupBy("intervention_id")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.sum(total.cast("long")).alias("score_sum"),
                       F.count(total).alias("scored"),
                       F.count_if(below("math_score") | below("reading_score")).alias("at_risk")))
    dim = dim_interventions.select(
        "intervention_id",
        match_key("lunch_type").alias("k_lunch"), match_key("test_preparation_course").alias("k_prep"),
        F.struct(trim_spaces("lunch_type").alias("lunch_type"),
                 trim_spaces("test_preparation_course").alias("test_preparation_course")).alias("spelling"))
    grouped = (per_member.join(dim, "intervention_id")
               .groupBy("k_lunch", "k_prep")
               .agg(F.min("spelling").alias("spelling"),
                    F.sum("rows").alias("total_students"),
                    F.sum("score_sum").alias("score_sum"),
                    F.sum("scored").alias("scored"),
                    F.sum("at_risk").alias("at_risk_students")))
    return grouped.select(
        F.col("spelling.lunch_type").alias("lunch_type"),
        F.col("spelling.test_preparation_course").alias("test_preparation_course"),
        F.col("total_students").cast("long").alias("total_students"),
        round_mean_of_three(F.col("score_sum"), F.col("scored")).alias("average_overall_score"),
        F.col("at_risk_students").cast("long").alias("at_risk_students"))


def risk_by_demographic_group(fact: DataFrame, dim_demographics: DataFrame) -> DataFrame:
    """Per gender and race/ethnicity group: students, actual and predicted at-risk counts and rates.

    Compares the model's stored predictions with actual outcomes group by
    group, which shows whether the early-warning signal is skewed toward or
    away from any group. Groups match on trimmed, case-insensitive text.
    """
    per_member = (fact.where(F.col("demographic_id").isNotNull())
                  .groupBy("demographic_id")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.count_if(below("math_score") | below("reading_score")).alias("actual"),
                       F.count_if(F.col("predicted_risk") == 1).alias("predicted"),
                       F.count_if(F.col("predicted_risk").isin(0, 1)).alias("with_prediction")))
    dim = dim_demographics.select(
        "demographic_id", match_key("gender").alias("k_gender"), match_key("race_ethnicity").alias("k_group"),
        F.struct(trim_spaces("gender").alias("gender"),
                 trim_spaces("race_ethnicity").alias("race_ethnicity")).alias("spelling"))
    grouped = (per_member.join(dim, "demographic_id")
               .groupBy("k_gender", "k_group")
               .agg(F.min("spelling").alias("spelling"),
                    F.sum("rows").cast("long").alias("students"),
                    F.sum("actual").cast("long").alias("actual_at_risk"),
                    F.sum("predicted").cast("long").alias("predicted_at_risk"),
                    F.sum("with_prediction").cast("long").alias("with_prediction")))
    return grouped.select(
        F.col("spelling.gender").alias("gender"),
        F.col("spelling.race_ethnicity").alias("race_ethnicity"),
        "students", "actual_at_risk", "predicted_at_risk",
        F.try_divide(F.col("actual_at_risk").cast("double"), F.col("students").cast("double")).alias("actual_rate"),
        F.try_divide(F.col("predicted_at_risk").cast("double"), F.col("with_prediction").cast("double"))
        .alias("predicted_rate"))
