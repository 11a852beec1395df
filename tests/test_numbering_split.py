"""Dense numbering and the stratified split against straightforward versions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from riskmart.operators import quality, star
from riskmart.operators.model import stratified_split
from riskmart.operators.numbering import number_rows
from riskmart.sources import fs


def skewed_rows(spark, n=5000):
    # One key holds a third of the rows, the rest spread out (made-up data).
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 101).alias("k"),
        F.col("id").alias("pos"),
        (F.col("id") * 7919 % 13).alias("v"))


def test_number_rows_equals_global_row_number(spark):
    df = skewed_rows(spark)
    got = number_rows(df, ["k", "v", "pos"], "n", start=11, partitions=7)
    expected = df.withColumn("n", F.row_number().over(Window.orderBy("k", "v", "pos")) + 10)
    assert got.select("pos", "n").exceptAll(expected.select("pos", "n")).count() == 0
    assert got.count() == df.count()


def test_number_rows_empty(spark):
    df = skewed_rows(spark).where(F.lit(False))
    assert number_rows(df, ["k", "pos"], "n").count() == 0


def test_students_are_numbered_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(star, "ROWS_AT_ONCE", 50)
    staged = spark.range(2000).select(F.lit(1).alias("landed_at"), (F.col("id") % 3).alias("landing_id"), F.col("id").alias("line_no"))
    numbered = star.surrogate_row_ids(staged)
    # Each task writes the rows that it has sorted to a file of its own.
    assert len(numbered.inputFiles()) > 20
    expected = staged.withColumn("student_id", F.row_number().over(Window.orderBy(*star.STAGED_ORDER)))
    assert numbered.select("line_no", "student_id").exceptAll(expected.select("line_no", "student_id")).count() == 0


def test_student_keys_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_AT_ONCE", 50)
    # Ids 0 to 9 come twice, and some are missing (made-up data).
    fact = spark.range(2000).select(F.when(F.col("id") >= 1990, F.col("id") - 1990).when(F.col("id") != 77, F.col("id")).alias("student_id"))
    counts = quality.check_unique({"fact_student_scores": fact}, {"fact_student_scores"})
    assert [tuple(r) for r in counts.collect()] == [("fact_student_scores", "student_id", 10, 10)]
    assert "RepartitionByExpression [k0" in (plan := counts._jdf.queryExecution().optimizedPlan().toString()) and "], 40" in plan


def labelled(spark, n=2003):
    return spark.range(n).select(
        (F.col("id") % 17).alias("landing_id"), F.col("id").alias("line_no"),
        F.when(F.col("id") % 6 == 0, 1).otherwise(0).alias("is_at_risk"))


def test_split_sizes_are_exact_per_label(spark):
    df = labelled(spark)
    split = stratified_split(df)
    counts = {(r["is_at_risk"], r["split"]): r["count"] for r in split.groupBy("is_at_risk", "split").count().collect()}
    for label in (0, 1):
        n = df.where(F.col("is_at_risk") == label).count()
        assert counts[(label, "test")] == int(0.2 * n + 0.5)
        assert counts[(label, "train")] == n - int(0.2 * n + 0.5)


def test_split_repeats_whatever_the_partitioning(spark):
    df = labelled(spark)
    a = stratified_split(df.repartition(3)).where("split = 'test'").select("landing_id", "line_no")
    b = stratified_split(df.repartition(11, "line_no")).where("split = 'test'").select("landing_id", "line_no")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = stratified_split(df, seed=7).where("split = 'test'").select("landing_id", "line_no")
    assert a.exceptAll(c).count() > 0


def test_split_does_not_follow_line_order(spark):
    df = labelled(spark)
    test_lines = [r["line_no"] for r in stratified_split(df).where("split = 'test' and is_at_risk = 0").collect()]
    assert min(test_lines) < 200 and max(test_lines) > 1800


def test_split_takes_the_first_rows_by_hash_and_keeps_no_sorted_copy(spark):
    df = labelled(spark).withColumn("note", F.when(F.col("line_no") % 5 > 0, "x"))
    before = set(checkpoints(spark))
    got = stratified_split(df).where("split = 'test'").select("line_no")
    order = Window.partitionBy("is_at_risk").orderBy(F.xxhash64(F.lit(42), "landing_id", "line_no"))
    ranked = df.withColumn("rank", F.row_number().over(order)).withColumn("n", F.count("*").over(Window.partitionBy("is_at_risk")))
    assert {r[0] for r in got.collect()} == {r[0] for r in ranked.where("rank <= floor(0.2 * n + 0.5)").select("line_no").collect()}
    assert set(checkpoints(spark)) == before


def checkpoints(spark) -> list[str]:
    return [name for name in fs.list_children(spark, spark.sparkContext.getCheckpointDir()) if name.startswith("rdd-")]
