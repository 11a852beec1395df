"""Lake writers: the bronze archive, the quarantine and the silver layer.

Archive and quarantine folders are write-once: a run writes under a
temporary name and renames into place, and a rerun of the same batch finds
the folder present and leaves it as it is, so an earlier copy is never
rewritten. Silver is partitioned by ``dt`` and ``batch_id``; a batch
replaces only its own partition (dynamic partition overwrite), so reruns of
a batch are idempotent and other batches of the day stay untouched.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskmart.operators.bronze import LINE_KEY
from riskmart.schemas import CATEGORY_FIELDS, SCORE_FIELDS
from riskmart.sources import fs
from riskmart.sources.csv_files import landed_headers, landed_lines


def write_once(df: DataFrame, final_path: str, partition_by: list[str] | None = None) -> bool:
    """Write df to final_path unless it already exists; True when this call wrote it."""
    spark = df.sparkSession
    if fs.exists(spark, final_path):
        return False
    staging = f"{final_path.rstrip('/')}-_pending-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    return fs.rename(spark, staging, final_path)


def land_csv_files(csv_files: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Land delivered files under ``root`` in the layout that the refresh jobs read: (landed_files, score_records), read back.

    Both tables are write-once, so a rerun after a stop goes on where it ended.
    """
    spark, tables = csv_files.sparkSession, []
    for name, rows in (("landed_files", landed_headers), ("score_records", landed_lines)):
        write_once(rows(csv_files), f"{root}/{name}.parquet")
        tables.append(spark.read.parquet(f"{root}/{name}.parquet"))
    return tables[0], tables[1]


def archive_files(csv_files: DataFrame, archive_root: str, run_date: dt.date, batch_id: str) -> None:
    """Keep the whole text of every delivered file, with its digest, under the run date and batch (write-once)."""
    write_once(csv_files.select("file_id", archive_name(run_date, batch_id).alias("archive_name"), "content", F.sha2("content", 256).alias("sha256")),
               f"{archive_folder(archive_root, run_date, batch_id)}/files")


def archive_name(run_date: dt.date, batch_id: str) -> F.Column:
    """`YYYY-MM-DD_<first 8 of batch>_<file name>`."""
    return F.concat(F.lit(f"{run_date:%Y-%m-%d}_{batch_id[:8]}_"), F.col("file_name"))


def archive_folder(archive_root: str, run_date: dt.date, batch_id: str) -> str:
    return f"{archive_root.rstrip('/')}/dt={run_date:%Y-%m-%d}/batch={batch_id}"


def archive_bronze(spark: SparkSession, archive_root: str, landed_files: DataFrame, score_records: DataFrame,
                   run_date: dt.date, batch_id: str) -> DataFrame:
    """Copy every landing's raw lines, as landed, under the run date and batch; report the copies.

    The copy keeps raw field text (null tokens, spaces, repeats). Reported
    per landing: archive name, header line and distinct archived lines, read
    back from the archive itself.
    """
    folder = archive_folder(archive_root, run_date, batch_id)
    landings = landed_files.select("landing_id", "file_name", "exported_at", "landed_at", "header_line",
                                   archive_name(run_date, batch_id).alias("archive_name"))
    write_once(landings, f"{folder}/landings")
    raw = score_records.select(*LINE_KEY, *CATEGORY_FIELDS, *SCORE_FIELDS, "overflow")
    write_once(raw, f"{folder}/lines")
    kept = spark.read.parquet(f"{folder}/lines")
    counts = kept.groupBy("landing_id").agg(F.count_distinct("line_no").alias("data_lines"))
    return (spark.read.parquet(f"{folder}/landings")
            .join(counts, "landing_id", "left")
            .select("landing_id", "archive_name", "header_line",
                    F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines")))


def quarantine(status: DataFrame, quarantine_root: str, batch_id: str) -> DataFrame:
    """Record rejected landings with their reasons for this batch (write-once)."""
    rejected = status.where(~F.col("accepted")).select(
        "landing_id", "file_name", "header_fields", "extra_field_lines", "non_numeric_lines",
        "null_category_lines", "over_length_lines", "kept_lines", "reasons")
    path = f"{quarantine_root.rstrip('/')}/batch_id={batch_id}"
    write_once(rejected, path)
    return status.sparkSession.read.parquet(path)


SILVER_COLUMNS = ["landing_id", "line_no", "source_file", *CATEGORY_FIELDS, *SCORE_FIELDS, "predicted_risk"]
SILVER_SCHEMA = T.StructType(
    [T.StructField("landing_id", T.LongType()), T.StructField("line_no", T.LongType()),
     T.StructField("source_file", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in CATEGORY_FIELDS]
    + [T.StructField(c, T.DoubleType()) for c in SCORE_FIELDS]
    + [T.StructField("predicted_risk", T.IntegerType()), T.StructField("dt", T.DateType()),
       T.StructField("batch_id", T.StringType())])


def read_silver(spark: SparkSession, silver_root: str) -> DataFrame:
    """All of silver with its fixed schema (empty when nothing was written yet)."""
    if not fs.exists(spark, silver_root):
        return spark.createDataFrame([], SILVER_SCHEMA)
    return spark.read.schema(SILVER_SCHEMA).parquet(silver_root)


def write_silver(scored: DataFrame, silver_root: str, run_time: dt.datetime, batch_id: str) -> DataFrame:
    """Append a scored batch under dt=<UTC date>/batch_id=<batch>; return that batch read back."""
    run_date = run_time.astimezone(dt.timezone.utc).date()
    out = scored.select(*SILVER_COLUMNS, F.lit(run_date).alias("dt"), F.lit(batch_id).alias("batch_id"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dt", "batch_id").parquet(silver_root))
    return read_silver_batch(scored.sparkSession, silver_root, run_date, batch_id)


def read_silver_batch(spark: SparkSession, silver_root: str, run_date: dt.date, batch_id: str) -> DataFrame:
    """One batch of silver; partition pruning reads only its folder."""
    return (read_silver(spark, silver_root)
            .where((F.col("dt") == F.lit(run_date)) & (F.col("batch_id") == F.lit(batch_id)))
            .select(*SILVER_COLUMNS, "dt", "batch_id"))


STAGING_VIEW = "stg_student_scores"


def register_staging(staged: DataFrame, name: str = STAGING_VIEW) -> DataFrame:
    """Expose the batch being loaded under a view name, replacing the previous batch's view.

    The staged rows are the silver batch read back, so the view costs no
    extra copy; readers of the view see exactly what the load consumes.
    """
    staged.createOrReplaceTempView(name)
    return staged.sparkSession.table(name)
