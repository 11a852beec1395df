"""What corrected files changed against the version before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.operators.bronze import parse_fields
from riskmart.schemas import CATEGORY_FIELDS, SCORE_FIELDS


def file_versions(files: DataFrame, id_col: str = "file_id") -> DataFrame:
    """Every file with the versions just before and after it: files of exactly the same name, in order of export and id.

    A name has as many rows as it was delivered, so its versions fit one task.
    """
    in_turn = Window.partitionBy("file_name").orderBy("exported_at", id_col)
    return files.select(id_col, "file_name", F.lag(id_col).over(in_turn).alias("previous_file_id"), F.lead(id_col).over(in_turn).alias("next_file_id"))


def compare_versions(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file with an earlier version: student records kept, added and removed.

    Records are equal when their eight parsed fields are, nulls included; repeated ones count as often as they occur. Each record
    counts for its own file and as a former one for the next version. Adding up both counts for each distinct record compares all
    versions in one aggregation, without meeting file by file.
    """
    versions = file_versions(files)
    fields = [*CATEGORY_FIELDS, *SCORE_FIELDS]
    counts = (parse_fields(lines).groupBy(F.col("landing_id").alias("file_id"), *fields).agg(F.count(F.lit(1)).alias("n"))
              .join(versions.select("file_id", "previous_file_id", "next_file_id"), "file_id"))
    sides = F.explode(F.array(F.struct(F.when(F.col("previous_file_id").isNotNull(), F.col("file_id")).alias("file_id"), F.col("n").alias("now"),
                                       F.lit(0).cast("long").alias("before")),
                              F.struct(F.col("next_file_id").alias("file_id"), F.lit(0).cast("long").alias("now"), F.col("n").alias("before"))))
    both = (counts.select(sides.alias("s"), *fields).where("s.file_id is not null").groupBy("s.file_id", *fields)
            .agg(F.sum("s.now").alias("now"), F.sum("s.before").alias("before")))
    changes = both.groupBy("file_id").agg(F.sum(F.least("now", "before")).alias("kept_records"), F.sum(F.greatest(F.col("now") - F.col("before"), F.lit(0))).alias("added_records"),
                                          F.sum(F.greatest(F.col("before") - F.col("now"), F.lit(0))).alias("removed_records"))
    return (versions.where("previous_file_id is not null").join(changes, "file_id", "left").fillna(0, ["kept_records", "added_records", "removed_records"])
            .select("file_id", "file_name", "previous_file_id", "kept_records", "added_records", "removed_records"))
