"""Connected components of a graph given as a table of links.

Each pass first joins the links inside every partition, whatever links it
holds, into stars around the smallest node, which leaves at most one link for each node
and partition. Then every node links its larger neighbours to the smallest
node that it knows, and itself and its smaller neighbours to the smallest of
them. Passes end when every node has one link, to a node that has none. A node with very many
links needs no single task, as links are dealt evenly and minima are combined before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.staging import ready, written

#: Links that a task joins at once.
_LINKS_AT_ONCE = 2_000_000


def stars(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked node but the smallest of its component, and that smallest node."""
    ids, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[:len(left)], ends[len(left):]
    root = np.arange(len(ids))
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    child = root != np.arange(len(ids))
    return ids[child], ids[root[child]]


def _join_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [(np.zeros(0, np.int64),) * 2], 0
    for batch in batches:
        held.append((batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False)))
        size += batch.num_rows
        if size >= _LINKS_AT_ONCE:
            held, size = [stars(*map(np.concatenate, zip(*held)))], 0
    node, low = stars(*map(np.concatenate, zip(*held)))
    for k in range(0, len(node), 100_000):
        yield pa.record_batch([pa.array(node[k:k + 100_000]), pa.array(low[k:k + 100_000])], ["node", "low"])


def _joined(links: DataFrame) -> DataFrame:
    return links.mapInArrow(_join_links, "node long, low long")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("_near")).select(
        "node", F.least("node", "_near").alias("_least"))
    return (both.where("low > node").join(least, "node")
            .select(F.col("low").alias("node"), F.col("_least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("low").alias("_least"))
    moved = (links.join(least, "node").where("low > _least")
             .select(F.col("low").alias("node"), F.col("_least").alias("low")))
    return least.withColumnRenamed("_least", "low").unionByName(moved).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether each node has one link, to a node that has none."""
    ends = links.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    seen = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.where("up > 1 or up = 1 and down = 1").isEmpty()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of ``links`` that is linked with another one.

    ``component`` is the smallest node reachable, itself included. Null ends,
    links of a node with itself and repeated links count for nothing.
    """
    ready(links.sparkSession)
    links = (links.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
             .select(F.col(left).cast("long").alias("node"), F.col(right).cast("long").alias("low")))
    state = written(_joined(_joined(links).distinct()), "links")
    while not _settled(state):
        state = written(_small_star(_large_star(_joined(state.hint("rebalance")))), "links")
    roots = state.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return state.select("node", F.col("low").alias("component")).unionByName(roots)
