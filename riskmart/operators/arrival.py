"""Arrival-order analysis of landed files: which landings were overtaken, and by how many.

Landing L is overtaken by M when M was exported later but landed earlier
(M.exported_at > L.exported_at and M.landed_at < L.landed_at, strictly).
Counting such M for every L is a two-dimensional dominance count; a
self-join would emit every pair. Instead both times are cut into quantile
buckets, giving a grid of cells:

* M in a cell strictly later in export and strictly earlier in landing
  counts in full: a prefix sum over the cell histogram (a grid bounded by
  the bucket counts, not the data) gives that number per cell;
* M in L's own export bucket, or in L's landing bucket with a later export
  bucket, is counted exactly inside that bucket by a merge count in numpy,
  one Arrow batch per bucket.

Bucket counts are chosen so that a bucket holds about ``bucket_rows``
landings, so each per-bucket task stays bounded as the table grows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.functions.expressions import floor_div
from riskmart.session import ship_package


def _splits(df: DataFrame, column: str, buckets: int) -> list[float]:
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(df.approxQuantile(column, probs, min(0.0005, 0.25 / buckets))))
    splits = [-math.inf, *cuts, math.inf]
    return splits if len(splits) >= 3 else [-math.inf, 0.0, math.inf]


def _count_dominated(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each i: #{j : keys[j] > keys[i] and values[j] < values[i]} (strict in both)."""
    # In this order a row can only be passed by rows before it; among equal keys, none before it has a smaller value.
    order = np.lexsort((-values, -keys))
    ranks = np.unique(values[order], return_inverse=True)[1]
    place, counts = np.arange(len(order)), np.zeros(len(order), dtype=np.int64)
    half = 1
    while half < len(order):  # each pair of rows meets once, in the two halves of one block
        block, left = place // (2 * half), place // half % 2 == 0
        by_value = np.lexsort((left, ranks, block))
        smaller = np.cumsum(left[by_value]) - block[by_value] * half
        counts[by_value] += np.where(left[by_value], 0, smaller)
        half *= 2
    out = np.empty_like(counts)
    out[order] = counts
    return out


def _within_export_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
    counts = _count_dominated(pdf["e"].to_numpy(), pdf["l"].to_numpy())
    return pd.DataFrame({"landing_id": pdf["landing_id"].to_numpy(), "n": counts})


def _within_landing_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
    counts = _count_dominated(pdf["b"].to_numpy(), pdf["l"].to_numpy())
    return pd.DataFrame({"landing_id": pdf["landing_id"].to_numpy(), "n": counts})


def overtaken_counts(landings: DataFrame, bucket_rows: int = 50_000) -> DataFrame:
    """landing_id -> number of landings exported later but landed earlier (zeros included)."""
    ship_package(landings.sparkSession)
    pts = landings.select("landing_id",
                          F.unix_micros("exported_at").cast("double").alias("e"),
                          F.unix_micros("landed_at").cast("double").alias("l")).checkpoint(eager=True)
    n = pts.count()
    buckets = max(1, math.ceil(n / bucket_rows))
    if buckets > 1:
        pts = Bucketizer(splitsArray=[_splits(pts, "e", buckets), _splits(pts, "l", buckets)],
                         inputCols=["e", "l"], outputCols=["b", "c"]).transform(pts)
    else:
        pts = pts.withColumn("b", F.lit(0)).withColumn("c", F.lit(0))
    pts = pts.withColumn("b", F.col("b").cast("int")).withColumn("c", F.col("c").cast("int")).checkpoint(eager=True)
    nb = int(pts.agg(F.max("b")).first()[0] or 0) + 1
    nc = int(pts.agg(F.max("c")).first()[0] or 0) + 1
    hist = pts.groupBy("b", "c").agg(F.count(F.lit(1)).alias("h"))
    spark = landings.sparkSession
    grid = (spark.range(nb * nc).select((F.col("id") / nc).cast("int").alias("b"),
                                        (F.col("id") % nc).cast("int").alias("c"))
            .join(hist, ["b", "c"], "left").fillna(0, subset=["h"]))
    left = Window.partitionBy("b").orderBy("c").rowsBetween(Window.unboundedPreceding, -1)
    grid = grid.withColumn("p", F.coalesce(F.sum("h").over(left), F.lit(0)))
    later = Window.partitionBy("c").orderBy(F.col("b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    grid = grid.withColumn("full", F.coalesce(F.sum("p").over(later), F.lit(0))).select("b", "c", "full")
    same_export = pts.groupBy("b").applyInPandas(_within_export_bucket, "landing_id long, n long")
    same_landing = pts.groupBy("c").applyInPandas(_within_landing_bucket, "landing_id long, n long")
    return (pts.select("landing_id", "b", "c")
            .join(grid, ["b", "c"])
            .join(same_export.withColumnRenamed("n", "n_e"), "landing_id")
            .join(same_landing.withColumnRenamed("n", "n_l"), "landing_id")
            .select("landing_id", (F.col("full") + F.col("n_e") + F.col("n_l")).cast("long").alias("overtaken_by")))


def out_of_order_landings(landed_files: DataFrame, bucket_rows: int = 50_000) -> DataFrame:
    """Landings overtaken by at least one later-exported landing, with the count and the delay."""
    counts = overtaken_counts(landed_files, bucket_rows).where(F.col("overtaken_by") > 0)
    delay = floor_div(F.unix_micros("landed_at") - F.unix_micros("exported_at"), F.lit(1_000_000).cast("long"))
    return (landed_files.join(counts, "landing_id")
            .select("landing_id", "file_name", "exported_at", "landed_at", "overtaken_by",
                    delay.alias("delay_seconds")))
