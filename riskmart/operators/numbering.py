"""Dense row numbering (1, 2, 3, ...) in a total order, without a single-task window.

A global ``row_number()`` with no partition sends every row to one task.
Instead rows are range-partitioned and sorted on the order columns, each
row takes its position inside its partition from
``monotonically_increasing_id`` (partition index in the upper bits, position
in the lower 33), the data is written so those positions are fixed,
and a table of per-partition row counts (one row per partition, bounded by
the partition count, not the data) turns positions into global numbers.
Range partitioning samples composite keys, so one hot leading key is split
across partitions by the later columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.session import written

_POSITION_BITS = 33


def number_rows(df: DataFrame, order_by: list[str | Column], id_col: str,
                start: int | Column = 1, partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start, start + 1, ... following ``order_by`` (which must be a total order).

    ``start`` may be a literal or a one-value column expression over a
    separate aggregate (joined in as a scalar).
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    # Without an explicit count, adaptive execution may merge adjacent range
    # partitions, which keeps the order; positions are fixed after that.
    ranged = (df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order))
    ranged = (ranged
              .sortWithinPartitions(*order)
              .withColumn("_mono", F.monotonically_increasing_id()))
    fixed = written(ranged, "numbered")
    fixed = (fixed.withColumn("_part", F.shiftright("_mono", _POSITION_BITS))
             .withColumn("_pos", F.col("_mono").bitwiseAND((1 << _POSITION_BITS) - 1)))
    sizes = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = fixed.join(F.broadcast(offsets), "_part")
    return (numbered.withColumn(id_col, (start_col + F.col("_offset") + F.col("_pos")).cast("long"))
            .drop("_mono", "_part", "_pos", "_offset"))


def next_id(df: DataFrame, id_col: str) -> int:
    """Largest existing id plus one (1 for an empty table); a single scalar aggregate."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value or 0) + 1
