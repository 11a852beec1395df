"""Readers for the landed-file tables and the warehouse tables of a data folder.

Every table is one Parquet dataset named ``<root>/<table>.parquet``. Reads
are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskmart.session import work_root

BRONZE_TABLES = ("landed_files", "score_records")
WAREHOUSE_TABLES = ("dim_demographics", "dim_interventions", "fact_student_scores", "at_risk_report")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; also makes sure the session has its work and checkpoint folder."""
    work_root(spark)
    return spark.read.parquet(table_path(root, name))


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files")


def score_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "score_records")
