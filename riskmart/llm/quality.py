"""Text quality: hashed word n-gram logistic regression, trained with follow-the-regularised-leader updates.

Words are runs of letters, of digits or of signs. The features of a text are its words and pairs
of neighbouring words; a word that repeats the one before it counts as the same mark whatever it
is. Each feature is hashed to a weight, and the score is the sparse dot product of
the weights with the shares that features have in the text. The updates leave weights of rare features at zero.

The fit reads a bounded sample of labelled texts in one task. Scoring reads every text as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm import hashing, worker
from riskmart.llm.staging import broadcast_if_small, ready, text_key, without_texts, written

THRESHOLD = 0.3
WEIGHT_BITS = 18
#: The fit reads at most so many labelled texts, none longer than so many bytes.
TRAIN_ROWS = 10_000
TRAIN_BYTES = 1 << 18
EPOCHS = 5
BATCH_ROWS = 32
#: Step size, and how strongly small and large weights are held down.
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.02, 0.05
#: Feature shares are small numbers; this brings them to a scale on which the updates move.
SCALE = 30.0

_BYTES = hashing.separators_to_zero(b" \t\n\r\x0b\x0c", lower=False)
_KINDS = np.array([0 if b in b" \t\n\r\x0b\x0c" else 2 if 48 <= b <= 57 else 1 if b >= 128 or chr(b).isalpha() else 3
                   for b in range(256)], np.uint8)
_AGAIN = np.uint64(0x51ED270B7F3A91C5)


def features(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of runs of rows, and where those of each row start (and the end).

    Each text must end with white space.
    """
    for part in hashing.slices(batch, "text"):
        data, bounds = hashing.text_bytes(part.column("text"))
        starts, words = hashing.word_hashes(data, _BYTES, _KINDS)
        again = np.zeros(len(words), bool)
        again[1:] = words[1:] == words[:-1]
        pairs = words.copy()
        pairs[1:] = hashing.sequence_hashes(words, 2) if len(words) > 1 else words[1:]
        first = np.searchsorted(starts, bounds)
        inner = first[:-1][first[:-1] < len(words)]
        pairs[inner] = words[inner]  # a text's first word has none before it
        again[inner] = False
        both = np.stack([words, np.where(again, _AGAIN, pairs)], axis=1).reshape(-1)
        yield (both >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64), 2 * first


def _margins(weights: np.ndarray, found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Dot product of each row's feature shares with the weights."""
    sums = np.concatenate([[0.0], np.cumsum(weights[found])])
    return SCALE * np.diff(sums[bounds]) / np.maximum(1, np.diff(bounds))


def fit(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights of all features, and of the constant as the last one, from hashed features and 0/1 labels."""
    z, n = np.zeros((1 << WEIGHT_BITS) + 1), np.zeros((1 << WEIGHT_BITS) + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z[at]) <= L1, 0.0, (np.sign(z[at]) * L1 - z[at]) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for epoch in range(EPOCHS):
        order = np.random.default_rng(epoch).permutation(len(texts))
        for lo in range(0, len(order), BATCH_ROWS):
            rows = order[lo:lo + BATCH_ROWS]
            sizes = np.array([len(texts[k]) for k in rows])
            at, own = np.unique(np.concatenate([*(texts[k] for k in rows), [len(z) - 1]]), return_inverse=True)
            now, share = weights(at), np.repeat(SCALE / np.maximum(1, sizes), sizes)
            doc = np.repeat(np.arange(len(rows)), sizes)
            margin = np.bincount(doc, now[own[:-1]] * share, len(rows)) + now[-1]
            off = 1 / (1 + np.exp(-np.clip(margin, -35, 35))) - labels[rows]
            step = np.bincount(own[:-1], off[doc] * share, len(at))
            step[-1] += off.sum()
            z[at] += step - (np.sqrt(n[at] + step ** 2) - np.sqrt(n[at])) / ALPHA * now
            n[at] += step ** 2
    return weights(np.arange(len(z)))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    worker.release()
    rows = []
    for batch in batches:
        found = (x[lo:hi].astype(np.int32) for x, bounds in features(batch) for lo, hi in zip(bounds[:-1], bounds[1:]))
        rows += zip(batch.column("place").to_pylist(), batch.column("label").to_pylist(), found)
    rows.sort(key=lambda r: r[0])  # the order of updates must not depend on that of partitions
    weights = fit([r[2] for r in rows], np.array([r[1] for r in rows], float))
    rows.clear()
    worker.release()
    yield pa.record_batch([pa.array([weights.astype(np.float32).tobytes()], pa.binary())], ["weights"])


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.concat(F.coalesce(F.col(text_col), F.lit("")), F.lit("\n")).cast("binary").alias("text"))


def is_held_out(id_col: str) -> F.Column:
    """Whether a document's label is kept from the fit: a fifth of all, by the checksum of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> np.ndarray:
    """Weights learnt from labelled documents that are not held out.

    Rows with a null id or label teach nothing. An id with several labels has the lowest. Without
    any labelled document all scores are one half.
    """
    ready(docs.sparkSession)
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
             .where(F.col("id").isNotNull() & F.col("label").isin(0, 1)).where(~is_held_out("id")).groupBy("id").agg(F.min("label").alias("label")))
    place = F.xxhash64("id").alias("place")
    chosen = written(known.select("id", "label", place).orderBy("place", "id").limit(TRAIN_ROWS), "labelled")
    sample = _texts(docs, id_col, text_col).join(broadcast_if_small(chosen), "id").where(F.octet_length("text") <= TRAIN_BYTES)
    fitted = sample.select("place", "label", "text").repartition(1).mapInArrow(_train, "weights binary").first()
    return np.frombuffer(fitted[0], np.float32) if fitted else np.zeros((1 << WEIGHT_BITS) + 1, np.float32)


def _score(weights) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker.release()
        for batch in batches:
            margins = [_margins(weights.value, found, bounds) for found, bounds in features(batch)]
            margin = np.concatenate(margins) + weights.value[-1] if margins else np.zeros(0)
            yield pa.record_batch([batch.column("id"), pa.array(1 / (1 + np.exp(-np.clip(margin, -35, 35))), pa.float64())], ["id", "score"])
    return run


def score(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """(id, score, predicted) for every row of ``docs``.

    ``score`` is the chance that the text is of quality, from the text alone, and ``predicted`` is 1 from ``threshold`` on.
    A null or empty text gets the score of the constant. Rows that repeat an id get a row each. Other columns are ignored.
    """
    spark = ready(docs.sparkSession)
    kind = dict(docs.dtypes)[id_col]
    scored = _texts(docs, id_col, text_col).mapInArrow(_score(spark.sparkContext.broadcast(weights)), f"id {kind}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` without texts predicted to be of low quality. Ids play no part, so they may be null or repeated."""
    texts = docs.select(text_key(F.col(text_col)).alias("key"), F.col(text_col).alias("text"))
    return without_texts(docs, score(texts, weights, "key").where("predicted = 0"), text_col, "low-quality")
