"""Near-duplicate embeddings: exact threshold pairs by dual traversal of cover trees.

Vectors are compared within their label only, by cosine. A few pivots, each
as far as possible from those before it, form the top of the tree: a label uses as many of them
as its rows need, and each vector belongs to its nearest pivot's cell. A vector meets
another cell only if it lies near enough to the border between both. Large
cells are cut into blocks, so that a hot label or a vector with many copies spreads over tasks.

In a task, each block becomes a cover tree: nested levels of balls, each level
with half the radius of the one above. Two trees are walked together. A
pair of balls is dropped when their centres are further apart than the threshold plus
both covering radii, and taken whole when even the furthest members are near
enough. Only what remains is compared vector by vector, so no pair is missed. Linked
vectors leave a task as counts and as one link each, never as all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.components import connected_components, stars
from riskmart.llm.staging import ready, written

COSINE = 0.98
#: Pivots of the top level, and vectors from which they are chosen.
PIVOTS = 32
PIVOT_SAMPLE = 2_048
#: Vectors of a block, and of a ball that is compared vector by vector.
BLOCK_ROWS = 2_048
LEAF_ROWS = 48

#: Allowance for rounding wherever a bound prunes or accepts.
_SLACK = 1e-7


@dataclass
class Ball:
    """A node of a cover tree: its centre, covering radius and members."""

    centre: int
    radius: float
    members: np.ndarray
    children: list[Ball] = field(default_factory=list)


def _distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * cosines))


def build(vectors: np.ndarray, members: np.ndarray | None = None, radius: float = 2.0) -> Ball:
    """Cover tree over unit vectors; each level halves the radius."""
    members = np.arange(len(vectors)) if members is None else members
    centre = int(members[0])
    ball = Ball(centre, float(_distance(vectors[members] @ vectors[centre]).max()), members)
    while radius >= ball.radius:
        radius /= 2
        if radius < _SLACK:
            return ball
    if len(members) <= LEAF_ROWS:
        return ball
    rest = members
    while len(rest):
        near = _distance(vectors[rest] @ vectors[rest[0]]) <= radius
        near[0] = True
        inside = rest[near]
        ball.children.append(build(vectors, inside, radius) if len(inside) > 1 else Ball(int(inside[0]), 0.0, inside))
        rest = rest[~near]
    return ball


class Links:
    """How many links each vector has and, instead of all links, enough of them to connect the same vectors."""

    def __init__(self, n: int) -> None:
        self.counts = np.zeros(n, np.int64)
        self.held: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        np.add.at(self.counts, left, 1)
        np.add.at(self.counts, right, 1)
        self._hold(left, right)

    def add_all(self, left: np.ndarray, right: np.ndarray) -> None:
        """Every vector of ``left`` with every one of ``right``."""
        self.counts[left] += len(right)
        self.counts[right] += len(left)
        self._hold(np.concatenate([left, np.full(len(right), left[0])]), np.concatenate([np.full(len(left), right[0]), right]))

    def _hold(self, left: np.ndarray, right: np.ndarray) -> None:
        self.held.append((left, right))
        self.size += len(left)
        if self.size > 1_000_000:
            self.held, self.size = [self.joined()], 0

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        return stars(*map(np.concatenate, zip(*self.held))) if self.held else (np.zeros(0, np.int64),) * 2


def _between(vectors: np.ndarray, left: list[Ball], right: list[Ball], cosine: float, links: Links) -> None:
    """Links between the members of balls of two trees, or of two parts of one tree."""
    apart = _distance(vectors[[b.centre for b in left]] @ vectors[[b.centre for b in right]].T)
    reach = np.add.outer([b.radius for b in left], [b.radius for b in right])
    for i, j in np.argwhere(apart <= _limit(cosine) + reach + _SLACK):
        _pair(vectors, left[i], right[j], apart[i, j] + reach[i, j], cosine, links)


def _pair(vectors: np.ndarray, a: Ball, b: Ball, furthest: float, cosine: float, links: Links) -> None:
    if furthest < _limit(cosine) - _SLACK:
        links.add_all(a.members, b.members)
    elif a.children or b.children:
        _between(vectors, a.children or [a], b.children or [b], cosine, links)
    else:
        i, j = np.nonzero(vectors[a.members] @ vectors[b.members].T >= cosine)
        links.add(a.members[i], b.members[j])


def _within(vectors: np.ndarray, ball: Ball, cosine: float, links: Links) -> None:
    """Links among the members of one ball."""
    if not ball.children:
        i, j = np.nonzero(np.triu(vectors[ball.members] @ vectors[ball.members].T >= cosine, 1))
        links.add(ball.members[i], ball.members[j])
        return
    parts = ball.children
    centres, radii = vectors[[b.centre for b in parts]], np.array([b.radius for b in parts])
    apart = _distance(centres @ centres.T)
    reach = np.add.outer(radii, radii)
    for i, j in np.argwhere(np.triu(apart <= _limit(cosine) + reach + _SLACK, 1)):
        _pair(vectors, parts[i], parts[j], apart[i, j] + reach[i, j], cosine, links)
    for part in parts:
        if len(part.members) > 1:
            _within(vectors, part, cosine, links)


def _limit(cosine: float) -> float:
    return math.sqrt(2.0 - 2.0 * cosine)


def _unit(vectors: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Positions of usable vectors and those vectors in double precision with length 1."""
    at, out = [], []
    for k, v in enumerate(vectors):
        if v.is_valid:
            x = v.values.to_numpy(zero_copy_only=False).astype(np.float64)
            with np.errstate(over="ignore", invalid="ignore"):
                x = x / np.abs(x).max() if len(x) and np.isfinite(x).all() and x.any() else None
            if x is not None:
                at.append(k)
                out.append(x / np.sqrt(x @ x))
    return np.array(at, np.int64), out


def _pivots(sample: list[np.ndarray]) -> np.ndarray:
    """Up to ``PIVOTS`` vectors, each the furthest from all before it."""
    vectors = np.stack(sample)
    chosen, nearest = [0], _distance(vectors @ vectors[0])
    while len(chosen) < min(PIVOTS, len(vectors)) and nearest.max() > _SLACK:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distance(vectors @ vectors[chosen[-1]]))
    return vectors[chosen]


def _assign(pivots: dict[int, np.ndarray], cosine: float) -> Callable:
    """The cell of each usable vector and the other cells that may hold vectors near it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, vectors = _unit(batch.column("vector"))
            blocks = batch.column("blocks").to_numpy()[at]
            cells, others = [], []
            for v, n in zip(vectors, blocks):
                tops = pivots[len(v)][:n] if len(v) in pivots else np.zeros((1, len(v)))
                to = _distance(tops @ v)
                own = int(to.argmin())
                width = np.maximum(_distance(tops @ tops[own]), _SLACK)
                border = (to ** 2 - to[own] ** 2) / (2 * width)
                cells.append(own)
                others.append([int(k) for k in np.flatnonzero(border <= _limit(cosine) + _SLACK) if k != own])
            yield pa.record_batch([batch.column("id").take(pa.array(at)), batch.column("label").take(pa.array(at)),
                                   pa.array([len(v) for v in vectors], pa.int32()), pa.array(cells, pa.int32()),
                                   pa.array(others, pa.list_(pa.int32())),
                                   pa.array([v.tobytes() for v in vectors], pa.binary())],
                                  ["id", "label", "size", "cell", "others", "vector"])
    return run


def _match(cosine: float) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        ids, side = table.column("id").to_numpy(), table.column("side").to_numpy()
        vectors = np.stack([np.frombuffer(x.as_buffer(), np.float64) for x in table.column("vector")])
        links = Links(len(ids))
        one_block = all(table.column(x)[0] == table.column(y)[0] for x, y in (("a", "b"), ("i", "j")))
        if not one_block:
            left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
            if len(left) and len(right):
                _between(vectors, [build(vectors, left)], [build(vectors, right)], cosine, links)
        else:
            _within(vectors, build(vectors), cosine, links)
        near = np.arange(len(ids))
        node, low = links.joined()
        near[node] = low
        found = links.counts > 0
        return pa.table({"id": ids[found], "n": links.counts[found], "near": ids[near[found]]})
    return run


def near_duplicates(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", cosine: float = COSINE) -> DataFrame:
    """(id, n_links, component_id, kept) for every id of ``embeddings``.

    Vectors link if their labels are equal and not null and their cosine, in double
    precision, is ``cosine`` or more. Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, nor do vectors of different length. ``n_links`` counts the vectors
    linked directly, ``component_id`` is the smallest id that links reach, and ``kept`` marks
    that vector. Of rows that repeat an id one is used. Other columns are ignored.
    """
    spark = ready(embeddings.sparkSession)
    rows = (embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                              F.col(vector_col).cast("array<double>").alias("vector"))
            .where("id is not null").dropDuplicates(["id"]))
    usable = rows.where("label is not null and vector is not null and not exists(vector, x -> x is null)")
    sizes = usable.groupBy("label").agg(F.least(F.lit(PIVOTS), F.ceil(F.count(F.lit(1)) / BLOCK_ROWS)).cast("int").alias("blocks"))
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).select("vector").toArrow().column("vector")
    by_size: dict[int, list[np.ndarray]] = {}
    for vector in _unit(sample)[1]:
        by_size.setdefault(len(vector), []).append(vector)
    pivots = {size: _pivots(found) for size, found in by_size.items()}
    cells = written(usable.join(sizes, "label").mapInArrow(
        _assign(pivots, cosine), f"id long, label {dict(usable.dtypes)['label']}, size int, cell int, others array<int>, vector binary"), "cells")
    space = ["label", "size"]
    blocks = (cells.groupBy(*space, "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("n"))
              .groupBy(*space).agg(F.map_from_entries(F.collect_list(F.struct("cell", "n"))).alias("_blocks")))
    own = F.pmod(F.xxhash64("id"), F.col("_blocks")[F.col("cell")]).cast("int")
    # A tile is two blocks, the one with the smaller cell and number first.
    tile = F.transform(F.sequence(F.lit(0), F.col("_blocks")[F.col("cell")] - 1), lambda k: F.struct(
        F.col("cell").alias("a"), F.least(k, "_own").alias("i"), F.col("cell").alias("b"), F.greatest(k, "_own").alias("j"),
        (k < F.col("_own")).cast("int").alias("side")))
    across = F.flatten(F.transform(F.filter("others", lambda c: F.col("_blocks")[c].isNotNull()), lambda c: F.transform(
        F.sequence(F.lit(0), F.col("_blocks")[c] - 1), lambda k: F.when(F.col("cell") < c, F.struct(
            F.col("cell").alias("a"), F.col("_own").alias("i"), c.alias("b"), k.alias("j"), F.lit(0).alias("side")))
        .otherwise(F.struct(c.alias("a"), k.alias("i"), F.col("cell").alias("b"), F.col("_own").alias("j"), F.lit(1).alias("side"))))))
    met = cells.join(blocks, space).withColumn("_own", own).select(*space, "id", "vector", F.inline(F.concat(tile, across)))
    found = written(met.groupBy(*space, "a", "i", "b", "j").applyInArrow(_match(cosine), "id long, n long, near long"), "near-vectors")
    groups = connected_components(found, "id", "near").withColumnsRenamed({"node": "id", "component": "component_id"})
    counts = found.groupBy("id").agg(F.sum("n").alias("n_links"))
    out = rows.select("id").join(counts, "id", "left").join(groups, "id", "left")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                      F.coalesce("component_id", "id").alias("component_id"),
                      (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))
