"""Benchmark decontamination: find documents that hold passages of test items.

Every run of ten consecutive words of a test item is a window; an item with fewer
words is one window. A Wu-Manber search over words finds all windows at
once: a table over blocks of two words tells how far the search may jump from any position. Where a
block may end a window, the hash of the words up to there leads to the windows that can match, and a direct comparison confirms them.

The windows travel to every task in blocks of bounded size. A test set beyond that size is searched
block by block, and the finds of a document are put together. A block takes a few times the memory of its text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.hashing import sequence_hashes, slices, word_hashes
from riskmart.llm.staging import ready, text_key, without_texts

WINDOW_WORDS = 10
#: Text of test items that is searched for at once.
PATTERN_BYTES = 16 << 20

# Digits, letters and all bytes of non-ASCII characters make words; A-Z become lower case.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_WORD_CODES = np.array([0 if c == 32 else c for c in _WORD_BYTES], dtype=np.uint8)


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words of UTF-8 text."""
    return text.translate(_WORD_BYTES).split()


@dataclass
class Words:
    """The words of many texts in one run of bytes: where each word starts, and the first word of each text, both with the end."""
    data: bytes
    starts: np.ndarray
    bounds: np.ndarray

    def run(self, at: int, length: int) -> list[bytes]:
        return words_of(self.data[self.starts[at]:self.starts[at + length]])


def hashed_words(texts: list[bytes]) -> tuple[Words, np.ndarray]:
    """The words of the texts and a hash for each."""
    data = b"".join(text + b" " for text in texts)
    starts, hashes = word_hashes(np.frombuffer(data or b" ", dtype=np.uint8), _WORD_CODES)
    ends = np.cumsum([0] + [len(text) + 1 for text in texts])
    return Words(data, np.append(starts, len(data)), np.searchsorted(starts, ends)), hashes


class WindowSearch:
    """Finds all windows of one length in the words of texts.

    Windows are positions in the words of the test items, so a window takes two numbers, however long it is.
    """

    def __init__(self, length: int, items: Words, hashes: np.ndarray, windows: np.ndarray) -> None:
        self.length, self.items, self.block = length, items, min(2, length)
        # Blocks with an equal place in the table share the shortest jump, so no window is jumped over.
        bits = min(24, max(12, 3 + len(windows).bit_length()))
        self.cut = np.uint64(64 - bits)
        self.jumps = np.full(1 << bits, length - self.block + 1, dtype=np.uint8)
        places = sequence_hashes(hashes, self.block) >> self.cut
        for before_end in range(length - self.block, -1, -1):
            self.jumps[places[windows + (length - self.block - before_end)]] = before_end
        keys = sequence_hashes(hashes, length)[windows]
        order = np.argsort(keys, kind="stable")
        keys, windows = keys[order], windows[order]
        # A window that an item repeats is kept once.
        item = np.searchsorted(items.bounds, windows, side="right")
        fresh = np.ones(len(keys), dtype=bool)
        fresh[1:] = (keys[1:] != keys[:-1]) | (item[1:] != item[:-1])
        self.keys, self.windows = keys[fresh], windows[fresh]

    def find(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, int, list[int]]]:
        """(text, start in it, items that hold the window) for each occurrence."""
        jumps = self.jumps[sequence_hashes(hashes, self.block) >> self.cut].tobytes()
        possible, texts = [], []
        for text, (first, end) in enumerate(pairwise(words.bounds.tolist())):
            at, last = first + self.length - self.block, end - self.block
            while at <= last:
                jump = jumps[at]
                if jump:
                    at += jump
                else:
                    possible.append(at - self.length + self.block)
                    texts.append((text, first))
                    at += 1
        if not possible:
            return
        keys = sequence_hashes(hashes, self.length)[possible]
        lows, highs = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
        for k in np.flatnonzero(highs > lows).tolist():
            found = words.run(possible[k], self.length)
            same = [w for w in self.windows[lows[k]:highs[k]].tolist() if self.items.run(w, self.length) == found]
            if same:
                yield texts[k][0], possible[k] - texts[k][1], (np.searchsorted(self.items.bounds, same, side="right") - 1).tolist()


def compile_windows(texts: list[bytes], length: int) -> list[WindowSearch]:
    """One search for each length of windows in the texts of test items."""
    items, hashes = hashed_words(texts)
    counts = np.diff(items.bounds)
    size, end = np.repeat(np.minimum(counts, length), counts), np.repeat(items.bounds[1:], counts)
    starts = np.flatnonzero(np.arange(len(hashes)) + size <= end)
    return [WindowSearch(int(n), items, hashes, starts[size[starts] == n]) for n in np.unique(size[starts])]


def _joined(found: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Sorted spans, with those that overlap or touch put together."""
    joined: list[dict[str, int]] = []
    for lo, hi in sorted(found):
        if joined and lo <= joined[-1]["end"]:
            joined[-1]["end"] = max(joined[-1]["end"], hi)
        else:
            joined.append({"start": lo, "end": hi})
    return joined


def _scan(compiled) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, searches = compiled.value
        for batch in batches:
            for part in slices(batch, "text"):
                words, hashes = hashed_words(part.column("text").to_pylist())
                spans = [[] for _ in range(part.num_rows)]
                items = [set() for _ in range(part.num_rows)]
                for search in searches:
                    for text, at, holders in search.find(words, hashes):
                        spans[text].append((at, at + search.length))
                        items[text].update(names[k] for k in holders if names[k] is not None)
                yield pa.record_batch(
                    [part.column("id"), part.column("row"), pa.array(np.diff(words.bounds), pa.int64()),
                     pa.array(map(_joined, spans), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     pa.array(map(sorted, items), pa.list_(pa.string()))], ["id", "row", "n_words", "spans", "items"])
    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", length: int = WINDOW_WORDS) -> DataFrame:
    """(id, n_words, n_hit, spans, items) for every row of ``docs``.

    ``spans`` are the word positions (start, end) inside occurrences of windows, ``n_hit`` is
    how many words they hold, and ``items`` are the ids, as sorted strings, of the test
    items found. Null texts have no words. An item with a null id marks words, but has no id to list. Repeated items
    count once, repeated documents get a row each, other columns are ignored.
    """
    spark = ready(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    items = (benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
             .where("text is not null").distinct())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / PATTERN_BYTES))
    texts = texts.select("id", (F.xxhash64("text") if blocks > 1 else F.lit(0).cast("long")).alias("row"),
                         F.col("text").cast("binary").alias("text"))
    schema = (f"id {dict(texts.dtypes)['id']}, row long, n_words long, "
              "spans array<struct<start: long, end: long>>, items array<string>")
    scans = []
    for k in range(blocks):
        chosen = [(r[0], r[1].encode()) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).toLocalIterator()]
        compiled = spark.sparkContext.broadcast(([item for item, _ in chosen], compile_windows([text for _, text in chosen], length)))
        scans.append(texts.mapInArrow(_scan(compiled), schema))
    found = scans[0]
    if blocks > 1:
        found = (reduce(DataFrame.unionAll, scans).groupBy("id", "row", "n_words")
                 .agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
                      F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
                      F.count(F.lit(1)).alias("_copies"))
                 .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), (F.col("_copies") / blocks).cast("int")))))
    hit = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")), lambda seen, x: F.struct(
        F.greatest(seen["end"], x["end"]).alias("end"),
        (seen["n"] + F.greatest(F.lit(0).cast("long"), x["end"] - F.greatest(seen["end"], x["start"]))).alias("n")))["n"]
    return found.select(F.col("id").alias(id_col), "n_words", hit.alias("n_hit"), "spans", "items")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without texts that hold a window of a test item. Ids play no part, so they may be null or repeated."""
    texts = docs.select(text_key(F.col(text_col)).alias("key"), F.col(text_col).alias("text"))
    return without_texts(docs, find_leaks(texts, benchmark, "key").where("n_hit > 0"), text_col, "leaks")
