"""Tokens of two tokenizers over the same texts, aligned by the bytes that they cover.

Two tokens are linked where their bytes overlap. Within a batch of texts every token points to the farthest
token of the other side that overlaps it, which is itself the last of its group if both end at the same byte. Doubling
these pointers leads every token to that last one in a few vectorised steps, and so names its group.

How often two ids are linked is counted over all texts. The commonest pairs, whose number has a fixed bound, are sent to all
tasks; counts of the others, which are few in any text, are joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm import worker
from riskmart.llm.byte_pairs import BytePairs
from riskmart.llm.hashing import slices
from riskmart.llm.staging import ready, written

#: Most id pairs that are broadcast: those that make up at least this part of all links.
COMMON_PAIRS = 500_000
SPACE = "▁"  # stands for a space in the second vocabulary
_PAIR = 1 << 32
_SCHEMA = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs map<long, long>"


class Aligner:
    """Both tokenizers, with the bytes of every id."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        import sentencepiece

        self.a, self.b = BytePairs(byte_level), sentencepiece.SentencePieceProcessor(model_proto=pieces)
        ids = range(self.b.get_piece_size())
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace(SPACE, " ").encode()
                        for k, p in zip(ids, self.b.id_to_piece(list(ids)))]
        self.b_sizes = np.array([len(p) for p in self.b_bytes], np.int64)
        # Every id with the sign that follows it: within a side, after the first side, after the group.
        n = max(len(self.a.sizes), len(self.b_sizes))
        self.written = np.array([b"%d%s" % (k, sign) for k in range(n) for sign in (b",", b"|", b";")], object)

    def tokens(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text by both; none if the second's tokens don't spell the text."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            same = text and b"".join(map(self.b_bytes.__getitem__, b)) == b" " + text.encode()
            yield (self.a.encode(" " + text, special=False).astype(np.int64), np.array(b, np.int64)) if same else (np.zeros(0, np.int64),) * 2


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of both sides the number of its group, given the bytes where tokens end; both end at the same byte."""
    n = len(a_ends)
    over_a, over_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    last = a_ends[over_b] == b_ends
    to = np.concatenate([n + over_a, np.where(last, n + np.arange(len(b_ends)), over_b)])
    while (to[to] != to).any():
        to = to[to]
    number = np.cumsum(last) - 1
    return number[to[:n] - n], number[to[n:] - n]


def links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of positions whose tokens overlap."""
    first = np.searchsorted(b_ends, np.concatenate([[0], a_ends[:-1]]), side="right")
    n = np.searchsorted(b_ends, a_ends) - first + 1
    left = np.repeat(np.arange(len(a_ends)), n)
    return left, np.arange(len(left)) + np.repeat(first - np.cumsum(n) + n, n)


def _align(models) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = worker.keep(("aligner", models.value[0]), lambda: Aligner(*models.value[1:]))
        for part in (part for batch in batches for part in slices(batch, "text")):
            found = list(both.tokens(part.column("text").to_pylist()))
            a, b = (np.concatenate([f[side] for f in found]) for side in (0, 1))
            a_at, b_at = (np.cumsum([0, *(len(f[side]) for f in found)]) for side in (0, 1))
            a_ends, b_ends = np.cumsum(both.a.sizes[a]), np.cumsum(both.b_sizes[b])
            a_group, b_group = group_ends(a_ends, b_ends)
            left, right = links(a_ends, b_ends)
            link_at, pair = np.searchsorted(left, a_at), a[left] * _PAIR + b[right]
            # The tokens in the order in which groups list them.
            place_a = np.arange(len(a)) + np.searchsorted(b_group, a_group)
            place_b = np.arange(len(b)) + np.searchsorted(a_group, b_group, side="right")
            listed = np.empty(len(a) + len(b), np.int64)
            listed[place_a] = 3 * a + np.append(a_group[1:] != a_group[:-1], True)[:len(a)]
            listed[place_b] = 3 * b + 2 * np.append(b_group[1:] != b_group[:-1], True)[:len(b)]
            listed = both.written[listed].tolist()
            groups, digests, keys, counts = [], [], [], []
            for k in range(part.num_rows):
                lo, hi = a_at[k], a_at[k + 1]
                groups.append(int(a_group[hi - 1] - a_group[lo]) + 1 if hi > lo else 0)
                digests.append(hashlib.sha256(b"".join(listed[lo + b_at[k]:hi + b_at[k + 1]])[:-1]).hexdigest() if hi > lo else "")
                key, count = np.unique(pair[link_at[k]:link_at[k + 1]], return_counts=True)
                keys.append(key)
                counts.append(count)
            offsets = pa.array(np.cumsum([0, *map(len, keys)]), pa.int32())
            pairs = pa.MapArray.from_arrays(offsets, pa.array(np.concatenate(keys)), pa.array(np.concatenate(counts)))
            numbers = [pa.array(np.asarray(x, np.int64)) for x in (np.diff(a_at), np.diff(b_at), groups, np.diff(link_at))]
            yield pa.record_batch([part.column("id"), *numbers, pa.array(digests, pa.string()), pairs],
                                  ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"])
    return run


def align_tokens(docs: DataFrame, byte_level_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row, id, n_a, n_b, n_groups, n_links, groups_sha256, pairs) for every row of ``docs``.

    Side a has the tokens of a space and the text by a tokenizers file with a byte-level vocabulary, side b those of the text by a
    sentencepiece model, which puts that space there itself. The driver reads both files. Special strings are plain text. ``pairs``
    maps a's id times 2^32 plus b's id to the links of the text between the two. ``groups_sha256`` is the digest of all
    groups written as ``a1,a2|b1;a3|b2,b3``. A text that is null or empty, or holds a character that b's tokens don't give back,
    has no tokens: zeros, an empty digest and an empty map. ``row`` is unique, also where rows repeat an id. Other columns are ignored.
    """
    spark = ready(docs.sparkSession)
    with open(byte_level_path, encoding="utf-8") as a, open(pieces_path, "rb") as b:
        files = a.read(), b.read()
    models = spark.sparkContext.broadcast((hash(files), *files))
    kind = dict(docs.dtypes)[id_col]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    aligned = texts.mapInArrow(_align(models), f"id {kind}, {_SCHEMA}")
    return written(aligned.select(F.monotonically_increasing_id().alias("row"), F.col("id").alias(id_col),
                                  *(c for c in aligned.columns if c != "id")), "alignment")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, count, best) for every linked id pair: its links in all texts, and whether no other pair of its b id has more."""
    counts = written(aligned.select(F.explode("pairs").alias("pair", "n")).groupBy("pair").agg(F.sum("n").alias("count")), "pairs")
    b = F.col("pair") % F.lit(_PAIR)
    most = counts.groupBy(b.alias("b")).agg(F.max("count").alias("most"))  # one row for each id of the vocabulary
    return written(counts.withColumn("b", b).join(F.broadcast(most), "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best")), "pairs")


def score_links(aligned: DataFrame, counts: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """``aligned`` without its pairs, with n_best, the links whose pair is the best of its b id, and count_sum, the sum of their pairs' counts."""
    size = counts.agg(F.count(F.lit(1)).alias("n"), F.sum("count").alias("links")).first()
    # No more than ``common_pairs`` pairs can have this count.
    least = 0 if size.n <= common_pairs else size.links / common_pairs
    in_texts = aligned.select("row", F.explode("pairs").alias("pair", "n"))
    seen = in_texts.join(F.broadcast(counts.where(F.col("count") >= least)), "pair", "left")
    known = seen.where("count is not null")
    if least:
        known = known.unionByName(seen.where("count is null").select("row", "pair", "n").join(counts.where(F.col("count") < least), "pair"))
    sums = known.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                    F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    return aligned.drop("pairs").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).drop("row")
