"""Bronze parsing, validation and cleaning on small built tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskmart.operators import bronze
from tests.builders import HEADER, edge_landing, landings, lines, ts


def by_line(df, *cols):
    return {r["line_no"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_null_tokens_and_score_parsing(spark):
    recs = [
        (1, 1, "None", "NA", "n/a", "none", "None", " 85", "1e2", "72.0", None),
        (1, 2, "#N/A", "<NA>", "NULL", "standard", "", "abc", "-1", "250", None),
        (1, 3, " NA", "group A", "x", "standard", "none", "+5", ".5", "1.", None),
        (1, 4, "female", "group A", "x", "standard", "none", "nan", "NaN", "null", None),
    ]
    parsed = bronze.parse_bronze_lines(lines(spark, recs))
    got = by_line(parsed, "gender", "race_ethnicity", "parental_education", "lunch_type",
                  "test_preparation_course", "math_score", "reading_score", "writing_score", "non_numeric")
    assert got[1] == (None, None, None, "none", None, 85.0, 100.0, 72.0, False)
    assert got[2] == (None, None, None, "standard", None, None, -1.0, 250.0, True)
    assert got[3] == (" NA", "group A", "x", "standard", "none", 5.0, 0.5, 1.0, False)
    assert got[4][5:] == (None, None, None, False)


def test_repeated_lines_count_once_and_identical_fields_stay_separate(spark):
    lf, sr = edge_landing(spark)
    doubled = sr.unionByName(sr.where("line_no = 3"))
    parsed = bronze.parse_bronze_lines(doubled)
    assert parsed.count() == 7
    assert parsed.where("line_no in (1, 2)").count() == 2


def test_risk_label_boundaries(spark):
    lf, sr = edge_landing(spark)
    labels = {r["line_no"]: r["is_at_risk"] for r in bronze.risk_label(sr).collect()}
    assert labels == {1: 0, 2: 0, 3: 1, 4: 0, 5: 1, 6: 0, 7: 1}


def test_edge_landing_is_accepted_and_cleaned(spark):
    lf, sr = edge_landing(spark)
    status = bronze.validate_landings(lf, sr).first()
    assert status["accepted"] and status["header_fields"] == 8 and status["kept_lines"] == 5
    clean = bronze.clean_bronze(lf, sr)
    rows = by_line(clean, "gender", "math_score", "reading_score", "source_file")
    assert sorted(rows) == [1, 2, 3, 4, 7]
    assert rows[4][0] == "Male  "
    assert rows[7][1:3] == (72.0, 49.9)
    assert rows[1][3] == "scores.csv"


def test_landing_rejections(spark):
    bom = "\ufeff" + HEADER
    lf = landings(spark, [
        (1, "ok.csv", ts(1), ts(1, 1), bom),
        (2, "seven.csv", ts(2), ts(2, 1), "a,b,c,d,e,f,g"),
        (3, "nine.csv", ts(3), ts(3, 1), HEADER + ",comment"),
        (4, "text.csv", ts(4), ts(4, 1), HEADER),
        (5, "nullcat.csv", ts(5), ts(5, 1), HEADER),
        (6, "long.csv", ts(6), ts(6, 1), HEADER),
        (7, "empty.csv", ts(7), ts(7, 1), HEADER),
        (8, "nulls.csv", ts(8), ts(8, 1), HEADER),
    ])
    good = ("female", "group A", "high school", "standard", "none", "70", "70", "70")
    sr = lines(spark, [
        (1, 1, *good, None),
        (2, 1, *good[:7], None, None),
        (3, 1, *good, "needs follow-up"),
        (4, 1, *good[:5], "seventy", "70", "70", None),
        (4, 2, *good, None),
        (5, 1, "NA", *good[1:], None),
        (6, 1, good[0], good[1], "x" * 101, *good[3:], None),
        (8, 1, *good[:5], "NA", "70", "70", None),
    ])
    got = {r["landing_id"]: r for r in bronze.validate_landings(lf, sr).collect()}
    assert got[1]["accepted"] and got[1]["header_fields"] == 8
    assert got[2]["header_fields"] == 7 and not got[2]["accepted"]
    assert got[3]["header_fields"] == 9 and got[3]["extra_field_lines"] == 1 and not got[3]["accepted"]
    assert got[4]["non_numeric_lines"] == 1 and not got[4]["accepted"]
    assert got[5]["null_category_lines"] == 1 and not got[5]["accepted"]
    assert got[6]["over_length_lines"] == 1 and not got[6]["accepted"]
    assert got[7]["kept_lines"] == 0 and not got[7]["accepted"]
    assert got[8]["kept_lines"] == 0 and not got[8]["accepted"]
    guard = {r["landing_id"] for r in bronze.column_count_guard(lf, sr).collect()}
    assert guard == {2, 3}
    training = {r["landing_id"] for r in bronze.training_set(lf, sr).select("landing_id").distinct().collect()}
    assert training == {1, 5, 6, 8}


def test_quality_report_counts(spark):
    lf, sr = edge_landing(spark)
    doubled = sr.unionByName(sr.where("line_no = 1"))
    row = bronze.bronze_quality_report(lf, doubled).first()
    assert (row["stored_rows"], row["lines"], row["repeated_lines"]) == (8, 7, 1)
    assert row["null_score_lines"] == 2
    assert row["fractional_scores"] == 1
    assert row["untrimmed_categories"] == 3
    assert row["accepted"]


def test_score_range_check(spark):
    lf, sr = edge_landing(spark)
    got = {r["column_name"]: (r["lines"], r["violations"], r["passed"])
           for r in bronze.check_score_range(sr).collect()}
    assert got["math_score"] == (7, 2, False)
    assert got["reading_score"] == (7, 0, True)
    assert got["writing_score"] == (7, 0, True)
    assert bronze.check_score_range(sr.where(F.lit(False))).where("passed").count() == 0


def test_repeats_are_dropped_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(bronze, "ROWS_AT_ONCE", 50)
    stored = spark.range(4000).select((F.col("id") % 2).alias("landing_id"), (F.col("id") % 1000 * 70_000).alias("line_no"), F.lit("a").alias("text"))
    once = bronze.each_once(stored, stored)
    sizes = [r["count"] for r in once.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) < 60
    assert once.columns == stored.columns
