"""Token ids of a corpus in a compact binary format.

Documents are sorted by id and dealt into shards by range. A shard is a series of rows
in Parquet files. Each row holds whole documents, their ids and lengths, and one stream
of token ids in blocks of fixed size. The ids of a block are transposed into byte planes (all lowest
bytes, then all second bytes, ...), since bytes of one significance resemble each
other, and each plane is compressed on its own with zstandard. The row's index gives the
compressed size of every plane, so any block can be read without those before it.
"""

from __future__ import annotations

import binascii
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskmart.llm import worker
from riskmart.llm.byte_pairs import BYTE_SIGNS
from riskmart.llm.hashing import slices
from riskmart.llm.staging import ready

END_ID = 2
BLOCK_IDS = 1 << 16
#: A row ends with the document in which it reaches this many ids.
ROW_IDS = 1 << 19
#: Words whose ids a worker keeps, and the longest of them. Others are encoded each time.
MAX_WORDS = 250_000
WORD_CHARS = 48
PLANES = 4


def pack(ids: np.ndarray, block: int = BLOCK_IDS) -> tuple[list[int], bytes]:
    """Compressed sizes of all planes, block by block, and the planes."""
    compress = zstandard.ZstdCompressor(level=1).compress
    planes = [compress(np.ascontiguousarray(part)) for lo in range(0, len(ids), block)
              for part in ids[lo:lo + block].astype("<u4").view(np.uint8).reshape(-1, PLANES).T]
    return [len(p) for p in planes], b"".join(planes)


def unpack(index: list[int], data: bytes) -> np.ndarray:
    """The ids again."""
    expand, ends = zstandard.ZstdDecompressor().decompress, np.cumsum([0, *index])
    planes = [np.frombuffer(expand(data[lo:hi]), np.uint8) for lo, hi in zip(ends[:-1], ends[1:])]
    blocks = [np.stack(planes[k:k + PLANES], axis=1).reshape(-1).view("<u4") for k in range(0, len(planes), PLANES)]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


class WordIds(dict):
    """Ids, as bytes, of each word that was encoded so far.

    For tokenizers that ignore case and white space and part a text by the rule in ``_WORD``.
    """

    def __init__(self, tokenizer) -> None:
        super().__init__()
        self.tokenizer, self.tokenize = tokenizer, tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        """The model alone encodes a word, with its bytes as the vocabulary writes them."""
        found = np.array([t.id for t in self.tokenize(word.encode().decode("latin-1").translate(BYTE_SIGNS))], "<u4").tobytes()
        if len(self) < MAX_WORDS and len(word) <= WORD_CHARS:
            self[word] = found
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        return [b"".join(map(self.__getitem__, _WORD.findall(text.lower()))) if _is_plain(text) else self._whole(text) for text in texts]

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


#: Endings after an apostrophe, runs of letters, single digits, and runs of other signs.
_NUMBERS = "\\d²³¹¼½¾"
_WORD = re.compile(rf"'(?:[stmd]|re|ve|ll)|[^\W_{_NUMBERS}]+|[{_NUMBERS}]|(?:[^\s\w]|_)+")
#: Characters that tokenizers normalise in their own way, or that may be missing from Python's tables.
_OTHER = re.compile("[^\x00-\x1b -~¡-įı-ɏ‐-‧‰-⁞€]")


def _is_plain(text: str) -> bool:
    """Whether ``_WORD`` parts the text as a tokenizer does: without rare characters and special tokens."""
    return "<|" not in text and not _OTHER.search(text)


def _word_ids(model) -> WordIds:
    """The tokenizer of a broadcast file, kept between the tasks of a worker."""
    def load() -> WordIds:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
        return WordIds(Tokenizer.from_str(model.value[1]))
    return worker.keep(("word ids", model.value[0]), load)


_SCHEMA = "shard int, row int, doc_ids array<long>, lengths array<long>, n_ids long, planes array<int>, data binary"


def _write_rows(model, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard = _word_ids(model), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        row, ids, streams, size = 0, [], [], 0

        def packed() -> pa.RecordBatch:
            planes, data = pack(np.frombuffer(b"".join(streams), "<u4"))
            return pa.record_batch([
                pa.array([shard], pa.int32()), pa.array([row], pa.int32()), pa.array([ids], pa.list_(pa.int64())),
                pa.array([[len(s) // 4 for s in streams]], pa.list_(pa.int64())), pa.array([size // 4], pa.int64()),
                pa.array([planes], pa.list_(pa.int32())), pa.array([data], pa.binary())],
                ["shard", "row", "doc_ids", "lengths", "n_ids", "planes", "data"])

        for batch in batches:
            for part in slices(batch, "text"):
                for doc, stream in zip(part.column("id").to_pylist(), words.encode(part.column("text").to_pylist())):
                    ids.append(doc)
                    streams.append(stream + end)
                    size += len(streams[-1])
                    if size >= 4 * ROW_IDS:
                        yield packed()
                        row, ids, streams, size = row + 1, [], [], 0
        if ids:
            yield packed()
    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = END_ID) -> None:
    """Encode every text and write the ids, each document followed by ``end_id``, to the folder ``path``.

    ``tokenizer_path`` is a tokenizers file, read by the driver. A null or empty text has
    only the end id. Documents are in ascending order of id, null first; those that repeat an id
    are in the order of their texts. Other columns are ignored.
    """
    spark = ready(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        data = file.read()
    model = spark.sparkContext.broadcast((hash(data), data))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    (ordered.mapInArrow(_write_rows(model, end_id), _SCHEMA).write.option("compression", "none").parquet(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document of the given rows with the checksum of its ids."""
    for batch in batches:
        for k in range(batch.num_rows):
            shard, row, docs, lengths, _, planes, data = (c[k].as_py() for c in batch.columns)
            ids = unpack(planes, data)
            ends = np.cumsum([0, *lengths])
            sums = [binascii.crc32(ids[lo:hi].tobytes()) for lo, hi in zip(ends[:-1], ends[1:])]
            yield pa.record_batch([pa.array([shard] * len(docs), pa.int32()), pa.array([row] * len(docs), pa.int32()),
                                   pa.array(docs, pa.int64()), pa.array(ends[:-1], pa.int64()), pa.array(lengths, pa.int64()),
                                   pa.array(sums, pa.int64())], ["shard", "row", "id", "at", "n_tokens", "ids_crc32"])


def read_documents(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of every document in the folder, from its stored ids.

    ``start`` counts the ids of all documents before it. A folder without documents gives no rows.
    """
    ready(spark)
    stored = spark.read.schema(_SCHEMA).parquet(path)
    sizes = stored.select("shard", "row", "n_ids")
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    # One row for each shard, then one for each row of a shard.
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("_n")).select(
        "shard", F.coalesce(F.sum("_n").over(before(Window.orderBy("shard"))), F.lit(0)).alias("_shard_start"))
    rows = sizes.join(shards, "shard").select("shard", "row", (F.col("_shard_start") + F.coalesce(F.sum("n_ids").over(
        before(Window.partitionBy("shard").orderBy("row"))), F.lit(0))).alias("_start"))
    found = stored.mapInArrow(_documents, "shard int, row int, id long, at long, n_tokens long, ids_crc32 long")
    return found.join(rows, ["shard", "row"]).select(F.col("id").alias(id_col), (F.col("_start") + F.col("at")).alias("start"),
                                                     "n_tokens", "ids_crc32")
