"""Substring deduplication by content-defined chunks.

A gear hash rolls over the bytes of a text, and a chunk ends where the hash of the last 16 bytes
is the least among its neighbours. So only nearby bytes decide on a cut: a passage is cut alike wherever it stands,
but for a few bytes at its ends. A chunk that a document with a smaller id holds, too, is a
repeat. Repeats in a row that are long enough are cut out of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.hashing import slices, text_bytes
from riskmart.llm.staging import ready

#: Bytes that the hash covers, and hashes on either side that a cut is compared with; a chunk has at least as many bytes, about twice as many on average.
NEAR_BYTES = 16
#: Most bytes of a chunk.
MAX_BYTES = 256
#: Repeats in a row are cut out from this many bytes on; a passage of fifty words has about three times as many.
MIN_REPEAT_BYTES = 100

_GEAR = np.random.default_rng(20240301).integers(0, 2**32, 256, dtype=np.uint32)
_NO_CUT = np.uint32(0xFFFFFFFF)


def cut_points(data: np.ndarray, bounds: np.ndarray) -> Iterator[list[int]]:
    """For each text between neighbouring ``bounds``, the ends of its chunks."""
    rolled = _GEAR[data]
    for k in range(4):  # doubles the bytes that count, up to 16
        step = 1 << k
        shifted = rolled.copy()
        shifted[step:] += rolled[:-step] << np.uint32(step)
        rolled = shifted
    # No cut depends on another text: hashes that reach back into one are left out, and so are the next text's first ones.
    for lo in bounds[:-1].tolist():
        rolled[lo:lo + NEAR_BYTES] = _NO_CUT
    least = np.pad(rolled, NEAR_BYTES, constant_values=_NO_CUT)
    for k in range(5):  # the least of 32 hashes in a row, then of 33
        least = np.minimum(least[:-(1 << k)], least[1 << k:])
    least = np.minimum(least[:-1], least[1:])
    marks = np.flatnonzero((rolled == least) & (rolled != _NO_CUT)) + 1
    first = np.searchsorted(marks, bounds)
    for lo, hi, a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), first[:-1].tolist(), first[1:].tolist()):
        ends, last = [], lo
        for mark in [*marks[a:b].tolist(), hi]:
            while mark - last > MAX_BYTES:
                last += MAX_BYTES
                ends.append(last)
            if mark - last >= NEAR_BYTES or mark == hi > last:
                ends.append(mark)
                last = mark
        yield ends


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            data, bounds = text_bytes(part.column("text"))
            raw, digests, counts = data.tobytes(), [], []
            for lo, ends in zip(bounds.tolist(), cut_points(data, bounds)):
                digests += [xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip([lo, *ends], ends)]
                counts.append(len(ends))
            own = np.repeat(np.arange(len(counts)), counts)
            at = np.arange(len(own)) - np.repeat(np.cumsum([0, *counts[:-1]]), counts)
            yield pa.record_batch([part.column("id").take(pa.array(own)), part.column("row").take(pa.array(own)), pa.array(at, pa.int32()),
                                   pa.array(np.array(digests, np.uint64).view(np.int64))], ["id", "row", "at", "digest"])


def _whole_characters(raw: bytes, at: int) -> int:
    """The next position that does not split a character."""
    while at < len(raw) and raw[at] & 0xC0 == 0x80:
        at += 1
    return at


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            data, bounds = text_bytes(part.column("text"))
            texts, gone, totals = [], [], []
            for lo, hi, ends, repeats in zip(bounds.tolist(), bounds[1:].tolist(), cut_points(data, bounds), part.column("repeats").to_pylist()):
                raw, runs = data[lo:hi].tobytes(), []
                for k in sorted(repeats or []):
                    a, b = (ends[k - 1] - lo if k else 0), ends[k] - lo
                    if runs and runs[-1][1] == a:
                        runs[-1][1] = b
                    else:
                        runs.append([a, b])
                runs = [[_whole_characters(raw, a), _whole_characters(raw, b)] for a, b in runs if b - a >= min(MIN_REPEAT_BYTES, len(raw))]
                kept = zip([0, *(b for _, b in runs)], [*(a for a, _ in runs), len(raw)])
                texts.append(b"".join(raw[a:b] for a, b in kept).decode())
                gone.append(sum(b - a for a, b in runs))
                totals.append(len(ends))
            yield pa.record_batch([part.column("id"), pa.array(totals, pa.int64()), pa.array([len(r or []) for r in part.column("repeats").to_pylist()], pa.int64()),
                                   pa.array(gone, pa.int64()), pa.array(texts, pa.string())], ["id", "n_chunks", "n_repeated", "n_bytes_cut", "text"])


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_chunks, n_repeated, n_bytes_cut, has_repeats, text) for every row of ``docs``.

    ``text`` lacks the passages that a document with a smaller id holds, too; without any
    it is unchanged, but a null text becomes empty. A copy of a whole document becomes empty. Passages
    that repeat only inside one document stay, and so do rows with a null id. Rows that repeat an id count as one
    document and get a row each. Other columns are ignored.
    """
    ready(docs.sparkSession)
    kind = dict(docs.dtypes)[id_col]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("row", F.xxhash64("text"))
    raw = texts.select("id", "row", F.col("text").cast("binary").alias("text"))
    chunks = raw.where("id is not null").mapInArrow(_chunks, f"id {kind}, row long, at int, digest long")
    shared = chunks.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("digest", "first")
    repeats = (chunks.join(shared, "digest").where("id > first").groupBy("id", "row").agg(F.collect_set("at").alias("repeats")))
    cut = raw.join(repeats, ["id", "row"], "left").select("id", "text", "repeats").mapInArrow(
        _cut, f"id {kind}, n_chunks long, n_repeated long, n_bytes_cut long, text string")
    return cut.select(F.col("id").alias(id_col), "n_chunks", "n_repeated", "n_bytes_cut", (F.col("n_bytes_cut") > 0).alias("has_repeats"), "text")
