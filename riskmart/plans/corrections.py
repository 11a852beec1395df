"""Loads that add to the fact: new files bring students, corrected files replace those of the version before.

Files of exactly the same name are versions of one file, in order of export and id. The fact holds the students of one
version per name, the one in force. A correction takes effect only if it is accepted and newer; students of all other
files keep their rows, ids and lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.operators import bronze
from riskmart.operators.model import score_rows
from riskmart.operators.numbering import next_id
from riskmart.plans import lake
from riskmart.plans.refresh import Lake, RunContext, load_star_schema
from riskmart.plans.training import ModelRegistry, train_risk_model
from riskmart.plans.warehouse import LoadRecord, Warehouse


def versions_in_force(wh: Warehouse, fact: DataFrame) -> DataFrame | None:
    """The version of each file whose students the fact holds: (file_name, version); None before the first such load.

    A version counts only while its load's rows are in the fact, so a full refresh or a replay in between puts none in force by mistake.
    """
    loaded = [r.extras["loaded_files"] for r in wh.records() if "loaded_files" in r.extras]
    if not loaded:
        return None
    held = fact.select(F.col("source_file").alias("file_name"), "batch_id").distinct()
    return (wh.spark.read.parquet(*loaded).join(held, ["file_name", "batch_id"], "left_semi")
            .groupBy("file_name").agg(F.max(F.struct("exported_at", "landing_id")).alias("version")))


def newest_versions(status: DataFrame, in_force: DataFrame | None) -> DataFrame:
    """Of each file name the latest accepted landing, if it is newer than the version in force."""
    version = F.struct("exported_at", "landing_id")
    newest = status.where("accepted").groupBy("file_name").agg(F.max(version).alias("newest"))
    if in_force is not None:
        newest = newest.join(in_force, "file_name", "left").where("version is null or newest > version")
    return status.join(newest.select(F.col("newest.landing_id").alias("landing_id")), "landing_id", "left_semi")


def apply_files(spark: SparkSession, lk: Lake, base_dir: str, csv_files: DataFrame, registry: ModelRegistry,
                batch_id: str | None = None, run_time: dt.datetime | None = None, **forest_overrides) -> LoadRecord | None:
    """Load delivered files into a warehouse that keeps its other students, in one publish; None if no file takes effect.

    Every file's text is archived and rejected files are quarantined with their reasons. Repeating a run, or delivering an older
    version late, changes nothing. Ids of new students continue after the largest one. The latest registered model
    scores them; without one, a first model is trained on the delivered lines. Rows that another job loaded from a file of
    the same name are replaced, too. The fact is written as a whole, in one pass without a shuffle of the rows that stay.
    """
    ctx = RunContext.create(None, "", batch_id, run_time)
    wh = lk.warehouse(spark, base_dir)
    tables = wh.tables()
    fact = tables["fact_student_scores"]
    landed, lines = lake.land_csv_files(csv_files, f"{lk.root}/landed/batch_id={ctx.batch_id}")
    lake.archive_files(csv_files, lk.archive, ctx.run_date, ctx.batch_id)
    status = bronze.stored_status(landed, lines).checkpoint(eager=True)
    lake.quarantine(status, lk.quarantine, ctx.batch_id)
    chosen = newest_versions(status, versions_in_force(wh, fact)).checkpoint(eager=True)
    if chosen.isEmpty():
        return None
    latest = registry.latest()
    if latest is None:
        trained, _ = train_risk_model(bronze.training_set(landed, lines), registry, **forest_overrides)
        model, version = trained.model, trained.version
    else:
        model, version = registry.load(latest["model_version"]), latest["model_version"]
    clean = bronze.each_once(bronze.clean_rows(bronze.parse_fields(lines), chosen), lines)
    silver = lake.write_silver(score_rows(model, clean), lk.silver, ctx.run_time, ctx.batch_id)
    staged = silver.join(chosen.select("landing_id", "landed_at"), "landing_id")
    demo, intv, added = load_star_schema(tables, staged, ctx.batch_id, ctx.load_time, version, next_id(fact, "student_id"))
    stay = fact.join(chosen.select(F.col("file_name").alias("source_file")), "source_file", "left_anti")
    return wh.publish(
        tables, {"dim_demographics": demo, "dim_interventions": intv, "fact_student_scores": stay.unionByName(added)}, ctx.batch_id,
        expected_fact_rows=stay.count() + silver.count(),
        extras={"loaded_files": chosen.select("landing_id", "file_name", "exported_at", F.lit(ctx.batch_id).alias("batch_id"))},
        info={"job": "apply_files", "model_version": version})
