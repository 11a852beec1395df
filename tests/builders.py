"""Small landed-file tables built inside tests.

All names, scores and files here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from riskmart.schemas import LANDED_FILES, SCORE_RECORDS

HEADER = "gender,race,parent_edu,lunch,prep,math,reading,writing"


def landings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (landing_id, file_name, exported_at, landed_at, header_line)."""
    return spark.createDataFrame(rows, LANDED_FILES)


def lines(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (landing_id, line_no, 5 categories, 3 score texts, overflow)."""
    return spark.createDataFrame(rows, SCORE_RECORDS)


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 9, day, hour, 0, 0, tzinfo=dt.timezone.utc)


def edge_landing(spark: SparkSession, landing_id: int = 1, file_name: str = "scores.csv"):
    """The edge rows: repeats, label boundaries, untrimmed text, quoting, null tokens, fractions."""
    recs = [
        (landing_id, 1, "female", "group B", "bachelor's degree", "standard", "none", "80", "80", "80", None),
        (landing_id, 2, "female", "group B", "bachelor's degree", "standard", "none", "80", "80", "80", None),
        (landing_id, 3, "male", "group A", "high school", "standard", "none", "49", "90", "90", None),
        (landing_id, 4, "Male  ", " group A", "High School ", "standard", "none", "50", "50", "10", None),
        (landing_id, 5, "male", "group A", "high school", "free/reduced", "completed", "", "40", "70", None),
        (landing_id, 6, "male", "group A", "high school", "free/reduced", "completed", "NA", "60", "70", None),
        (landing_id, 7, "female", "group C", 'college, "other"', "standard", "none", "72.0", "49.9", "70", None),
    ]
    return (landings(spark, [(landing_id, file_name, ts(1), ts(1, 2), HEADER)]), lines(spark, recs))
