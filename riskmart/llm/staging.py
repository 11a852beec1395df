"""Steps shared by the corpus operators: written intermediate tables and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.session import broadcast_if_small, ship_package, written

BATCH_ROWS = 1_000
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def text_key(text: Column) -> Column:
    """Tells texts apart, whatever the ids of their rows. A null text is an empty one."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def ready(spark: SparkSession) -> SparkSession:
    """Make the package importable in Python workers, and send them texts in small batches.

    Spark's default of 10,000 rows for a batch suits numbers; as many whole texts take a large part
    of a worker's memory. A value that the session sets itself stays.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH) == "10000":
        spark.conf.set(_BATCH, BATCH_ROWS)
    return spark


def without_texts(docs: DataFrame, texts: DataFrame, text_col: str, purpose: str) -> DataFrame:
    """``docs`` without the rows whose text has one of the keys in ``texts``, whatever their ids."""
    dropped = written(texts.select(F.col("key").alias("_dropped")).distinct(), purpose)
    return docs.join(broadcast_if_small(dropped), text_key(F.col(text_col)) == F.col("_dropped"), "left_anti")
