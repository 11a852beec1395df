"""Documents packed into sequences of a fixed number of tokens, with little room left over.

Documents become token ids, and longer ones are cut. The pieces are then placed in rounds, those of
the largest sizes first. A round range-sorts the sequences that are still open by their free room. Each size of the
round, from the largest down, takes the sequences with the least room that holds it, as many pieces
in each as fit; which piece goes where follows from its rank among its size and the rank of the sequence.
Pieces left over begin new sequences. Then the room is updated, and the next sizes follow. The
sizes of a round are chosen so that a new sequence never has room for another piece of the same round.

Ranks are found by distributed sorts. Only counts for each size, at most as many as a sequence has
tokens, come together to match sizes with room.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm import worker
from riskmart.llm.byte_pairs import BytePairs
from riskmart.llm.hashing import slices
from riskmart.llm.staging import ready, written
from riskmart.operators.numbering import number_rows

MAX_TOKENS = 1024
END_ID = 2


def _cut(model, max_tokens: int, end_id: int, kind: pa.DataType) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = worker.keep(("byte pairs", model.value[0]), lambda: BytePairs(model.value[1]))
        for part in (part for batch in batches for part in slices(batch, "text")):
            docs, pieces, starts, ids = [], [], [], []
            for doc, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist()):
                found = np.append(pairs.encode(text), end_id).astype("<u4")
                cuts = [0, *range(len(found) % max_tokens or max_tokens, len(found), max_tokens)]
                docs += [doc] * len(cuts)
                pieces += range(len(cuts))
                starts += cuts
                ids += [found[lo:hi].tobytes() for lo, hi in zip(cuts, [*cuts[1:], len(found)])]
            yield pa.record_batch([pa.array(docs, kind), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                                   pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                                  ["id", "piece", "start", "length", "ids"])
    return run


def cut_documents(docs: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS, end_id: int = END_ID,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(item, id, piece, start, length, ids) for every piece of every document.

    ``tokenizer_path`` is a tokenizers file with a byte-level vocabulary, read by the driver. A document is its ids
    and ``end_id``; a null or empty text has only that. One of more than ``max_tokens`` is
    cut into pieces of that length, of which the first may be shorter. ``item`` is unique, also where rows repeat an id;
    ``ids`` are little-endian unsigned 32-bit integers. Other columns are ignored.
    """
    spark = ready(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        data = file.read()
    model = spark.sparkContext.broadcast((hash(data), data))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    pieces = texts.mapInArrow(_cut(model, max_tokens, end_id, pa.int64()), "id long, piece int, start long, length long, ids binary")
    return written(pieces.select(F.monotonically_increasing_id().alias("item"), F.col("id").alias(id_col), "piece", "start", "length", "ids"), "pieces")


def least_sizes(capacity: int) -> list[int]:
    """For each round, the size above which its pieces are.

    Up to an eighth of a sequence, a round holds the sizes of which equally many fit; then sizes halve.
    """
    return [*(capacity // k for k in range(2, 8)), *(capacity >> k for k in range(3, capacity.bit_length())), 0]


def match_sizes(sizes: list[tuple[int, int]], room: dict[int, int], capacity: int, rank: int = 0) -> tuple[list[tuple], dict[int, int], int]:
    """Places for the pieces of one round, given the number of pieces by size and of open sequences by room.

    Pieces are ranked from the largest, sequences from the least room, and new sequences follow these. Returns moves
    (length, first and end of the pieces' ranks, first rank of the sequences, pieces in each, room), for each room the rank
    from which its sequences are left as they were, and the number of new sequences.
    """
    rooms = sorted(room)
    firsts = dict(zip(rooms, np.cumsum([0, *(room[r] for r in rooms)]).tolist()))
    ends, n_open, opened, moves = {r: firsts[r] + room[r] for r in rooms}, sum(room.values()), 0, []
    for length, n in sorted(sizes, reverse=True):
        while n:
            k = bisect_left(rooms, length)
            free = rooms[k] if k < len(rooms) else capacity
            each = free // length
            if k < len(rooms):
                used, first = min(-(-n // each), ends[free] - firsts[free]), firsts[free]
                firsts[free] += used
                if firsts[free] == ends[free]:
                    rooms.pop(k)
            else:
                used, first = -(-n // each), n_open + opened
                opened += used
            put = min(n, used * each)
            moves.append((length, rank, rank + put, first, each, free))
            rank, n = rank + put, n - put
    return moves, firsts, opened


def best_fit(items: DataFrame, capacity: int = MAX_TOKENS) -> DataFrame:
    """(item, sequence_id, offset) for every row of ``items``, which has a unique ``item`` and its ``length``.

    Lengths are from 1 to ``capacity``. The pieces of a sequence follow each other from offset 0 without gaps. Without
    items there are no rows.
    """
    spark = items.sparkSession
    ranked = number_rows(items.select("item", "length"), [F.desc("length"), "item"], "rank", start=0)
    sizes = {r.length: r["count"] for r in ranked.groupBy("length").count().collect()}  # at most ``capacity`` rows
    open_ = spark.createDataFrame([], "sequence_id long, room long")
    placed, rank, opened, high = [], 0, 0, capacity
    for low in least_sizes(capacity):
        now = [(s, n) for s, n in sizes.items() if low < s <= high]
        high = low
        if not now:
            continue
        by_room = number_rows(open_, ["room", "sequence_id"], "at", start=0)
        room = {r.room: r["count"] for r in by_room.groupBy("room").count().collect()}
        moves, left, new = match_sizes(now, room, capacity, rank)
        n_open, end = sum(room.values()), rank + sum(n for _, n in now)
        moves = spark.createDataFrame(moves, "length long, first long, end long, first_at long, each long, room long")
        nth = F.col("rank") - F.col("first")
        found = (ranked.where(F.col("rank").between(rank, end - 1)).join(F.broadcast(moves), "length").where("rank >= first and rank < end")
                 .select("item", "length", (F.col("first_at") + F.floor(nth / F.col("each"))).alias("at"), "room",
                         (F.lit(capacity) - F.col("room") + nth % F.col("each") * F.col("length")).alias("offset"),
                         ((nth % F.col("each") == F.col("each") - 1) | (F.col("rank") == F.col("end") - 1)).alias("last")))
        begun = found.where(F.col("at") >= n_open).withColumn("sequence_id", F.col("at") - n_open + opened)
        joined = found.where(F.col("at") < n_open).join(by_room.select("at", "sequence_id"), "at")
        columns = ["item", "sequence_id", "offset", "length", "last"]
        here = written(begun.select(*columns).unionByName(joined.select(*columns)), "placed")
        placed.append(here.select("item", "sequence_id", "offset"))
        if room:
            left = spark.createDataFrame(list(left.items()), "room long, left_from long")
            open_ = by_room.join(F.broadcast(left), "room").where("at >= left_from").select("sequence_id", "room")
        after = here.where("last").select("sequence_id", (F.lit(capacity) - F.col("offset") - F.col("length")).alias("room"))
        open_ = open_.unionByName(after.where("room > 0"))
        rank, opened = end, opened + new
    out = items.select("item", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).limit(0)
    for part in placed:
        out = out.unionByName(part)
    return out


def packed_sequences(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """(sequence_id, ids) for training: the ids of each sequence's pieces, one after another.

    A sequence has at most as many pieces as tokens.
    """
    both = pieces.select("item", "ids").join(places, "item")
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return both.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda all_, part: F.concat(all_, part["ids"])).alias("ids"))
