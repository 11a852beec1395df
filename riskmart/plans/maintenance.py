"""Warehouse maintenance jobs: member merges, the lineage migration, the at-risk log.

Each job reads one consistent snapshot, builds the new table versions and
publishes them together through the warehouse's audited commit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.functions.expressions import ntz_literal, uuid_from
from riskmart.operators import quality, reports, star
from riskmart.operators.numbering import next_id, number_rows
from riskmart.plans.warehouse import AuditFailed, LoadRecord, Warehouse
from riskmart.schemas import DEMOGRAPHIC_FIELDS, FACT_COLUMNS, INTERVENTION_FIELDS
from riskmart.session import ROWS_AT_ONCE, tasks_for

MIGRATION_COLUMNS = ["student_id", "demographic_id", "intervention_id", "batch_id", "load_date",
                     "source_file", "model_version"]


def merge_members(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Dimensions without merged-away members, and the fact repointed to survivors.

    The merge map has one row per near-duplicate member, so it is small; the
    fact keeps every row and column, only keys in a duplicate group change.
    """
    demo_map = quality.merge_map(tables["dim_demographics"], "demographic_id", DEMOGRAPHIC_FIELDS)
    intv_map = quality.merge_map(tables["dim_interventions"], "intervention_id", INTERVENTION_FIELDS)
    demo = tables["dim_demographics"].join(demo_map.select(F.col("old_id").alias("demographic_id")),
                                           "demographic_id", "left_anti")
    intv = tables["dim_interventions"].join(intv_map.select(F.col("old_id").alias("intervention_id")),
                                            "intervention_id", "left_anti")
    fact = tables["fact_student_scores"]
    fact = (fact.join(demo_map.select(F.col("old_id").alias("demographic_id"), F.col("survivor_id").alias("_d")),
                      "demographic_id", "left")
            .withColumn("demographic_id", F.coalesce("_d", "demographic_id")).drop("_d"))
    fact = (fact.join(intv_map.select(F.col("old_id").alias("intervention_id"), F.col("survivor_id").alias("_i")),
                      "intervention_id", "left")
            .withColumn("intervention_id", F.coalesce("_i", "intervention_id")).drop("_i"))
    return {"dim_demographics": demo, "dim_interventions": intv, "fact_student_scores": fact.select(*FACT_COLUMNS)}


def merge_duplicate_members(wh: Warehouse) -> LoadRecord:
    """Merge near-duplicate members and publish dimensions and fact together."""
    tables = wh.tables()
    return wh.publish(tables, merge_members(tables), None, info={"job": "merge_duplicate_members"})


def backfill_lineage(fact: DataFrame, migration_time: dt.datetime) -> DataFrame:
    """A fresh lower-case UUID for each row without a batch id; migration time for missing load dates.

    The UUID derives from the migration time and the row's key, so a retried
    task produces the same value and no two rows share one.
    """
    stamp = F.lit(migration_time.isoformat())
    return (fact
            .withColumn("batch_id", F.coalesce(F.col("batch_id"), uuid_from(F.lit("migration"), stamp,
                                                                            F.col("student_id"))))
            .withColumn("load_date", F.coalesce(F.col("load_date"),
                                                ntz_literal(migration_time))))


def migrate_lineage(wh: Warehouse, migration_time: dt.datetime) -> LoadRecord:
    """Merge duplicates, backfill lineage, require unique member keys, publish together.

    Rerunning on the migrated warehouse finds nothing to merge or fill and
    returns the same rows.
    """
    tables = wh.tables()
    merged = merge_members(tables)
    merged["fact_student_scores"] = backfill_lineage(merged["fact_student_scores"], migration_time)
    natural = quality.check_unique({**tables, **merged}, {"dim_demographics", "dim_interventions"}).where(F.col("key_name").contains(","))
    bad = natural.where(F.col("excess_rows") > 0).collect()
    if bad:
        raise AuditFailed(f"dimension keys still not unique: {[r.asDict() for r in bad]}")
    return wh.publish(tables, merged, None, info={"job": "migrate_lineage", "migration_time": migration_time.isoformat()})


def identify_at_risk_students(wh: Warehouse, log_time: dt.datetime) -> DataFrame:
    """Append one log row per current fact row with math or reading below 50; return the new rows.

    Log ids continue after the largest existing id in ascending student id
    order; a rerun appends the same students again with new ids.
    """
    tables = wh.tables()
    log = tables["at_risk_report"]
    first = next_id(log, "log_id")
    candidates = reports.at_risk_candidates(tables["fact_student_scores"])
    numbered = number_rows(candidates, ["student_id"], "log_id", start=first, partitions=tasks_for(candidates, ROWS_AT_ONCE))
    rows = reports.at_risk_log_rows(numbered, log_time.replace(tzinfo=None) if log_time.tzinfo else log_time)
    record = wh.publish(tables, {}, None, appends={"at_risk_report": rows}, info={"job": "identify_at_risk_students"})
    segment = record.tables["at_risk_report"][-1]
    return wh.spark.read.parquet(segment).select("log_id", "log_date", "student_id", "math_score",
                                                  "reading_score", "intervention_needed")


def upsert_members(wh: Warehouse, name: str, staged: DataFrame, id_col: str, fields) -> DataFrame:
    """Add the staged rows' new members to a dimension, publish it as a new version and return it read back."""
    tables = wh.tables()
    grown = star.upsert_dimension(tables[name], staged, id_col, fields)
    record = wh.publish(tables, {name: grown}, None, info={"job": f"upsert_{name}"})
    return wh.table(name, record.tables)
