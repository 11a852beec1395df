"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold. Every link between different sets is found; copies of a set are
joined once.

1. In any fixed order of all shingles, two sets that link share ``k`` of their first ``n - ceil(t * n) + k``
   shingles. The order of the hashes shows which sets share enough of these with others.
   The other sets are done. Of copies, one document goes on.
2. In each of these sets, the shingles are ordered from rare to frequent, and the leading ones are indexed. Pairs
   that share ``k`` of them form clusters of sets that may link, so a chance phrase in common joins none. Sets whose sizes are
   too far apart are not clustered. Of the sets that hold a shingle, all are first paired with one, which gathers most of
   a group of near copies. Then only sets that are still apart are paired with each other, so pairs don't grow
   with the square of a group's size.
3. The sets of a cluster meet in tiles. A tile holds one size band of a large
   cluster or a part of it, so a task's memory is bounded, and meets only
   tiles of its own and the next band. Inside, a hashed bitmap for each set
   bounds each overlap from above by bit counts. Only pairs that pass are
   intersected as sorted arrays, and only while they are not yet connected.
4. The links of all tiles give connected components.

Rows travel between steps as packed arrays, one row for each batch and part
of the hash space. Shuffled data are in proportion to the text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.llm import hashing, worker
from riskmart.llm.components import connected_components
from riskmart.llm.staging import broadcast_if_small, ready, text_key, written

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
#: Shingles in more documents than this are ordered by their count; at most so many are kept, most frequent first.
FREQUENT_DOCUMENTS = 24
MAX_FREQUENT = 1_000_000
#: Sets with a leading shingle in common are counted pair by pair up to this number. More are joined in a chain by size.
PAIRED_SETS = 32
#: Shingles that all sets of one tile may hold together.
TILE_SHINGLES = 1 << 20
#: Shingles that a task counts or indexes at once, and least number of such tasks.
PART_SHINGLES = 1 << 22
MIN_PARTS = 16

_WORDS = hashing.separators_to_zero(b" \t\n\r\x0b\x0c")


def _texts(docs: DataFrame, id_col: str, text_col: str, *others: str) -> DataFrame:
    """Ids and texts as bytes, each text with a line end at its end."""
    return docs.select(F.col(id_col).cast("long").alias("id"),
                       F.concat(F.coalesce(F.col(text_col), F.lit("")), F.lit("\n")).cast("binary").alias("text"), *others)


def shingle_sets(batch: pa.RecordBatch, length: int) -> Iterator[np.ndarray]:
    """For each row, the sorted hashes of its distinct shingles.

    A text of fewer words than ``length``, but not none, has one shingle: all of it.
    """
    for part in hashing.slices(batch, "text"):
        data, bounds = hashing.text_bytes(part.column("text"))
        starts, words = hashing.word_hashes(data, _WORDS)
        shingles = hashing.sequence_hashes(words, length)
        first = np.searchsorted(starts, bounds)
        for lo, hi in zip(first[:-1], first[1:]):
            if hi - lo >= length:
                yield np.unique(shingles[lo:hi - length + 1])
            else:
                yield hashing.sequence_hashes(words[lo:hi], int(hi - lo)) if hi > lo else np.zeros(0, np.uint64)


def least_shared(n, percent: int):
    """How many leading shingles two linked sets share at least, if the smaller one has ``n`` shingles."""
    return 1 + (-(-percent * n // 100) - 1) // 6


def leading_shingles(n, percent: int):
    """How many shingles of a set of ``n`` lead, so that linked sets share ``least_shared`` of them in any common order."""
    return n - -(-percent * n // 100) + least_shared(n, percent)


def _fingerprint(shingles: np.ndarray) -> int:
    """64 bits that stand for the whole set."""
    total = np.add.reduce(hashing.mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)
    return int(hashing.mix(np.array([total + np.uint64(len(shingles))])).view(np.int64)[0])


def _packed(parts: int, keys: np.ndarray, bits: int, *columns: np.ndarray) -> Iterator[list]:
    """Sort by key and cut into the parts of the key space: part, keys, further columns, as bytes."""
    order = np.argsort(keys)
    keys = keys[order]
    slot = ((keys >> np.uint64(bits - 32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(slot, prepend=-1))
    columns = [c[order] for c in columns]
    for lo, hi in zip(cuts, [*cuts[1:], len(keys)]):
        yield [int(slot[lo]), keys[lo:hi], *(c[lo:hi] for c in columns)]


def _rows(rows: list[list], names: list[str]) -> pa.RecordBatch:
    """A record batch of a part number and packed arrays."""
    return pa.record_batch([pa.array([r[0] for r in rows], pa.int32()),
                            *(pa.array([r[k].tobytes() for r in rows], pa.binary()) for k in range(1, len(names)))], names)


def _parts(sized: DataFrame, count: str = "n") -> int:
    """Parts of the hash space for the counted shingles of the given sets, so that each fits a task at any size of the corpus."""
    return max(MIN_PARTS, -(-(sized.agg(F.sum(count)).first()[0] or 0) // PART_SHINGLES))


def _describe(length: int, percent: int) -> Callable:
    """Size and fingerprint of each set, its number of leading shingles, and how many of them another set must have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker.release()
        for batch in batches:
            found = [(len(s), _fingerprint(s) if len(s) else None) for s in shingle_sets(batch, length)]
            n = np.array([x[0] for x in found], np.int64)
            # The smallest set that a set of n shingles can link with has percent * n / 100.
            yield pa.record_batch([batch.column("id"), batch.column("row"), pa.array(n), pa.array([x[1] for x in found], pa.int64()),
                                   pa.array(np.where(n, leading_shingles(n, percent), 0)),
                                   pa.array(least_shared(-(-percent * n // 100), percent))], ["id", "row", "n", "set_id", "leading", "least"])
    return run


def _gathered(batches: Iterator[pa.RecordBatch], length: int, pick: Callable, limit: int = 1 << 19) -> Iterator[list]:
    """Arrays that ``pick`` takes from each id and set, joined up to about ``limit`` values or 65,536 sets."""
    worker.release()
    held, size = [], 0
    for batch in batches:
        for id_, shingles in zip(batch.column("id").to_pylist(), shingle_sets(batch, length)):
            if len(shingles) and id_ is not None:
                held.append(pick(id_, shingles))
                size += len(held[-1][0])
                if size >= limit or len(held) == 1 << 16:
                    yield [np.concatenate(c) for c in zip(*held)]
                    held, size = [], 0
    if held:
        yield [np.concatenate(c) for c in zip(*held)]
    held.clear()
    worker.release()


def _by_document(length: int, percent: int, parts: int) -> Callable:
    """The leading shingles of every set in the order of their hashes, by part of the hash space.

    Half of each value tells the shingle, the other half the document by the lower 32 bits of its id. Documents
    that share these are counted together, so that at worst a set too many goes on.
    """
    def leading(id_: int, shingles: np.ndarray) -> list[np.ndarray]:
        taken = shingles[:leading_shingles(len(shingles), percent)]
        return [hashing.mix(taken), np.full(len(taken), id_ & 0xFFFFFFFF, np.uint64)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, owners in _gathered(batches, length, leading):
            yield _rows([[slot, part << np.uint64(32) | ids] for slot, part, ids in _packed(parts, keys, 64, owners)], ["part", "keys"])
    return run


def _count_shared(table: pa.Table) -> pa.Table:
    """How many leading shingles of each document another one has, too."""
    both = np.sort(np.concatenate([np.frombuffer(key.as_buffer(), np.uint64) for key in table.column("keys")]))
    same = (both[1:] >> np.uint64(32)) == (both[:-1] >> np.uint64(32))
    shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    owners, counts = np.unique(both[shared] & np.uint64(0xFFFFFFFF), return_counts=True)
    return pa.table({"owner": owners.astype(np.int64), "n": counts.astype(np.int64)})


def _spread(length: int, parts: int) -> Callable:
    """The upper 32 bits of every shingle, packed by part of the hash space."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (keys,) in _gathered(batches, length, lambda _, s: [(s >> np.uint64(32)).astype(np.uint32)]):
            yield _rows([[slot, k.astype(np.uint32)] for slot, k in _packed(parts, keys.astype(np.uint64), 32)], ["part", "keys"])
    return run


def _frequent(least: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(k.as_buffer(), np.uint32) for k in table.column("keys")])
        keys, counts = np.unique(keys, return_counts=True)
        kept = counts > least
        return pa.table({"key": keys[kept].astype(np.int64), "n_docs": counts[kept].astype(np.int64)})
    return run


def frequent_shingles(texts: DataFrame, length: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted upper halves of the hashes of frequent shingles, with their document counts.

    Counts cover all the given texts. Only the order of shingles depends on them,
    so the bound on their number changes speed and no result.
    """
    counted = (texts.mapInArrow(_spread(length, parts), "part int, keys binary")
               .groupBy("part").applyInArrow(_frequent(FREQUENT_DOCUMENTS), "key long, n_docs long"))
    top = counted.orderBy(F.desc("n_docs"), "key").limit(MAX_FREQUENT).toArrow()
    keys, counts = top.column("key").to_numpy().astype(np.uint32), top.column("n_docs").to_numpy()
    order = np.argsort(keys)
    return keys[order], counts[order]


def _index(length: int, percent: int, parts: int, frequent) -> Callable:
    """The leading shingles of each set, rare ones first, with the set's fingerprint, size and group, which comes as its id."""
    def leading(group: int, shingles: np.ndarray) -> list[np.ndarray]:
        keys, counts = frequent.value
        n = len(shingles)
        take = leading_shingles(n, percent)
        if len(keys):
            upper = (shingles >> np.uint64(32)).astype(np.uint32)
            at = np.minimum(np.searchsorted(keys, upper), len(keys) - 1)
            shingles = shingles[np.argsort(np.where(keys[at] == upper, counts[at], 0), kind="stable")]
        fingerprint = np.int64(_fingerprint(np.sort(shingles)))
        return [shingles[:take], np.full(take, fingerprint), np.full(take, n, np.int32), np.full(take, group)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _gathered(batches, length, leading, 1 << 18):
            yield _rows(list(_packed(parts, columns[0], 64, *columns[1:])), ["part", "keys", "sets", "sizes", "groups"])
    return run


def paired_with_first(keys: np.ndarray, sets: np.ndarray, sizes: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The same as ``paired_sets``, but each set is only paired with the first one that holds the shingle, too."""
    order = np.lexsort((sets, keys))
    keys, sizes = keys[order], sizes[order].astype(np.int64)
    names, sets = np.unique(sets[order], return_inverse=True)
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    first = np.repeat(starts, np.diff(starts, append=len(keys)))
    small, large = np.minimum(sizes, sizes[first]), np.maximum(sizes, sizes[first])
    at = np.flatnonzero((sets != sets[first]) & (100 * small >= percent * large))
    _, kept, counts = np.unique(sets[first[at]] * len(names) + sets[at], return_index=True, return_counts=True)
    at = at[kept]
    yield names[sets[first[at]]], names[sets[at]], counts, least_shared(small[at], percent)


def paired_sets(keys: np.ndarray, sets: np.ndarray, sizes: np.ndarray, percent: int,
                groups: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """Pairs of sets near in size with leading shingles in common: both sets, how many these are, and how many it takes.

    Of a shingle that very many sets hold, only neighbours in size are paired, and one such shingle is enough.
    Sets of one group are not paired, as they are together already. Neighbours stand for their groups.
    """
    groups = sets if groups is None else np.where(groups == 0, sets, groups)
    order = np.argsort(keys, kind="stable")
    shared = np.flatnonzero(np.diff(keys[order]) == 0)
    order = order[np.union1d(shared, shared + 1)]
    order = order[np.lexsort((sets[order], sizes[order], keys[order]))]
    keys, sizes = keys[order], sizes[order].astype(np.int64)
    names, both = np.unique(np.concatenate([sets[order], groups[order]]), return_inverse=True)
    sets, groups = both[:len(order)], both[len(order):]
    _, shingle, held = np.unique(keys, return_inverse=True, return_counts=True)
    many = held[shingle] > PAIRED_SETS
    for step in range(1, min(PAIRED_SETS, held.max(initial=0))):
        near = (keys[step:] == keys[:-step]) & (groups[step:] != groups[:-step]) & (100 * sizes[:-step] >= percent * sizes[step:])
        for chained in (False, True) if step == 1 else (False,):
            at, ends = np.flatnonzero(near & (many[:-step] == chained)), groups if chained else sets
            _, first, counts = np.unique(ends[at] * len(names) + ends[at + step], return_index=True, return_counts=True)
            at = at[first]
            yield names[ends[at]], names[ends[at + step]], counts, np.zeros_like(at) if chained else least_shared(sizes[at], percent)


def _pair(percent: int, grouped: bool) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        keys, sets, sizes, groups = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(name)]) for name, kind in (
            ("keys", np.uint64), ("sets", np.int64), ("sizes", np.int32), ("groups", np.int64)))
        pairs = paired_sets(keys, sets, sizes, percent, groups) if grouped else paired_with_first(keys, sets, sizes, percent)
        found = [(np.zeros(0, np.int64),) * 4, *pairs]
        return pa.table(dict(zip(("a", "b", "n", "least"), map(np.concatenate, zip(*found)))))
    return run


def _as_bytes(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                sets = list(shingle_sets(part, length))
                yield pa.record_batch([part.column("id"), pa.array([_fingerprint(s) for s in sets], pa.int64()),
                                       pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "set_id", "shingles"])
    return run


def _bitmap(shingles: np.ndarray, words: int) -> np.ndarray:
    bit = shingles & np.uint64(64 * words - 1)
    out = np.zeros(words, np.uint64)
    np.bitwise_or.at(out, (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return out


def linked_in_tile(sets: list[np.ndarray], side: np.ndarray, percent: int) -> np.ndarray:
    """For each set the position of the first set that it is connected with by links in this tile.

    ``side`` is 0 or 1; if both occur, only pairs across the sides are compared.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets, side = [sets[k] for k in order], side[order]
    sizes = np.array([len(s) for s in sets])
    words = 1 << min(7, max(0, math.ceil(math.log2(max(1, sizes[-1] / 16)))))
    maps = np.stack([_bitmap(s, words) for s in sets])
    bits = np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
    group, across = np.arange(len(sets)), side.any() and not side.all()
    for k, own in enumerate(sets):
        end = int(np.searchsorted(sizes, 100 * len(own) / percent, side="right"))
        near = np.arange(k + 1, end)
        near = near[(group[near] != group[k]) & ((side[near] != side[k]) if across else True)]
        if not len(near):
            continue
        common = np.bitwise_count(maps[near] & maps[k]).sum(axis=1, dtype=np.int64)
        # A bit that only one of two sets has stands for a shingle that the other lacks.
        most = np.minimum(len(own) - (bits[k] - common), sizes[near] - (bits[near] - common))
        for other in near[100 * most >= percent * (len(own) + sizes[near] - most)]:
            if group[other] != group[k]:
                both = len(np.intersect1d(own, sets[other], assume_unique=True))
                if 100 * both >= percent * (len(own) + len(sets[other]) - both):
                    group[group == group[other]] = group[k]
    first = np.full(len(sets), len(sets))
    np.minimum.at(first, group, order)
    out = np.empty(len(sets), np.int64)
    out[order] = first[group]
    return out


def _compare(percent: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
        first = linked_in_tile(sets, table.column("side").to_numpy(), percent)
        linked = first != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[first[linked]]})
    return run


def _tiled(members: DataFrame, percent: int) -> DataFrame:
    """One row for each set and tile in which it meets others: set_id, cluster, tile, side."""
    ratio = math.log(100 / percent)
    banded = members.withColumn("_band", F.floor(F.log(F.col("n").cast("double")) / ratio).cast("int"))
    loads = banded.groupBy("cluster", "_band").agg(F.sum("n").alias("_load"))
    whole = loads.groupBy("cluster").agg(F.sum("_load").alias("_all"),
                                         F.map_from_entries(F.collect_list(F.struct("_band", "_load"))).alias("_loads"))
    parts = lambda band: F.ceil(2 * F.coalesce(F.col("_loads")[band], F.lit(0)) / TILE_SHINGLES).cast("int")
    own = F.pmod(F.xxhash64("set_id"), F.col("_own")).cast("int")
    tile = lambda a, i, b, j: F.concat_ws(".", a, i, b, j)
    pairs = lambda count, make: F.when(F.col(count) > 0, F.transform(F.sequence(F.lit(0), F.col(count) - 1), make)).otherwise(F.array())
    meets = F.concat(
        pairs("_own", lambda k: F.struct(tile("_band", F.least(k, "_part"), "_band", F.greatest(k, "_part")).alias("tile"),
                                         (k < F.col("_part")).cast("int").alias("side"))),
        pairs("_up", lambda k: F.struct(tile("_band", "_part", F.col("_band") + 1, k).alias("tile"), F.lit(0).alias("side"))),
        pairs("_down", lambda k: F.struct(tile(F.col("_band") - 1, k, "_band", "_part").alias("tile"), F.lit(1).alias("side"))))
    alone = F.array(F.struct(F.lit("all").alias("tile"), F.lit(0).alias("side")))
    return (banded.join(whole, "cluster")
            .withColumns({"_own": parts(F.col("_band")), "_up": parts(F.col("_band") + 1), "_down": parts(F.col("_band") - 1)})
            .withColumn("_part", own)
            .select("set_id", "id", "cluster", F.inline(F.when(F.col("_all") <= TILE_SHINGLES, alone).otherwise(meets))))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    length: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    Words are runs of anything but space, tab and line ends, with A-Z in lower case.
    A text without words, or null, has no shingles and links with nothing.
    Repeated texts link; ``component_id`` is the smallest id that links reach. Rows with a null
    id are described but in no component. Rows that repeat an id each get a row. Other columns are ignored.
    """
    return _grouped(docs, id_col, text_col, length, percent).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("kept.id", "id").alias("component_id"))


def _grouped(docs: DataFrame, id_col: str, text_col: str, length: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """(id, row, n, kept) for every row: the key of its text, its number of shingles, and the least (id, row) of its component."""
    spark: SparkSession = ready(docs.sparkSession)
    texts = _texts(docs, id_col, text_col)
    keyed = _texts(docs.withColumn("row", text_key(F.col(text_col))), id_col, text_col, "row")
    described = written(keyed.mapInArrow(_describe(length, percent), "id long, row long, n long, set_id long, leading long, least long"), "shingle-sets")
    shared = (texts.mapInArrow(_by_document(length, percent, _parts(described, "leading")), "part int, keys binary")
              .groupBy("part").applyInArrow(_count_shared, "owner long, n long").groupBy("owner").agg(F.sum("n").alias("shared")))
    able = (described.where("set_id is not null").withColumn("owner", F.col("id").bitwiseAND(0xFFFFFFFF))
            .join(shared, "owner").where("shared >= least"))
    # Of equal sets one document goes on: the one with the smallest id, as in the sets below.
    able = able.groupBy("set_id").agg(F.min("id").alias("id"), F.first("n").alias("n"))
    able = written(able.groupBy("id").agg(F.sum("n").alias("n")), "linkable")
    # Written once, as the steps below read these texts several times.
    texts, parts = written(keyed.join(broadcast_if_small(able.select("id")), "id", "left_semi"), "linkable-texts"), _parts(able)
    keys = spark.sparkContext.broadcast(frequent_shingles(texts, length, parts))

    def pairs(grouped_texts: DataFrame, grouped: bool) -> DataFrame:
        index = grouped_texts.mapInArrow(_index(length, percent, parts, keys), "part int, keys binary, sets binary, sizes binary, groups binary")
        return (index.groupBy("part").applyInArrow(_pair(percent, grouped), "a long, b long, n long, least long")
                .groupBy("a", "b").agg(F.sum("n").alias("n"), F.min("least").alias("least")).where("n >= least").select("a", "b"))

    near = written(connected_components(pairs(texts.select(F.lit(0).cast("long").alias("id"), "text"), False), "a", "b"), "near-sets")
    groups = written(described.join(near, described["set_id"] == near["node"]).select("id", "row", "component").distinct(), "near-texts")
    apart = texts.join(broadcast_if_small(groups), ["id", "row"], "left").select(F.coalesce("component", F.lit(0)).alias("id"), "text")
    clusters = connected_components(pairs(apart, True).union(near), "a", "b")
    sets = described.where("set_id is not null and id is not null").groupBy("set_id").agg(
        F.min(F.struct("id", "row")).alias("first"), F.first("n").alias("n")).select("set_id", "first.id", "n", "first")
    members = written(sets.drop("first").join(clusters.withColumnsRenamed({"node": "set_id", "component": "cluster"}), "set_id"), "clusters")
    tiles = written(_tiled(members, percent), "tiles")
    needed = texts.join(broadcast_if_small(members.select("id")), "id", "left_semi")
    links = (needed.mapInArrow(_as_bytes(length), "id long, set_id long, shingles binary").join(tiles, ["id", "set_id"])
             .select("cluster", "tile", "side", "set_id", "shingles")
             .groupBy("cluster", "tile").applyInArrow(_compare(percent), "a long, b long"))
    joined = connected_components(links, "a", "b").withColumnsRenamed({"node": "set_id", "component": "_root"})
    roots = sets.select("set_id", "first").join(joined, "set_id", "left").withColumn("_root", F.coalesce("_root", "set_id"))
    least = roots.groupBy("_root").agg(F.min("first").alias("kept"))
    named = roots.join(least, "_root").select("set_id", "kept")
    return described.join(named, "set_id", "left").select("id", "row", "n", "kept")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group that links, directly or through others: one with the smallest id.

    Of rows that repeat an id and a text, one stays; other texts under the same id are judged on their own. Rows with a null id stay.
    """
    found = written(_grouped(docs, id_col, text_col).where("id is not null").select(
        "id", "row", (F.struct("id", "row") != F.col("kept")).alias("linked")), "groups")
    same = (F.col(id_col) == F.col("_id")) & (text_key(F.col(text_col)) == F.col("_row"))
    dropped = found.where("linked").select(F.col("id").alias("_id"), F.col("row").alias("_row"))
    docs = docs.join(broadcast_if_small(dropped), same, "left_anti")
    repeated = written(found.where("linked is null or not linked").groupBy(F.col("id").alias("_id"), F.col("row").alias("_row"))
                       .count().where("count > 1").drop("count"), "repeats")
    if repeated.isEmpty():
        return docs
    repeated = broadcast_if_small(repeated)
    return docs.join(repeated, same, "left_anti").union(docs.join(repeated, same, "left_semi").dropDuplicates([id_col, text_col]))
