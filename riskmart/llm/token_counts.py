"""Token counts by a finite-state transducer compiled from a byte-pair tokenizer.

The tokenizer joins the neighbouring pieces whose concatenation ranks best,
again and again. Two tokens can follow each other in its output exactly if it
splits their concatenation into these two. So the last token of any prefix of a text follows from
the last tokens of shorter prefixes that the longest token can still reach, which is a bounded
state. Reading a character leads from one state to the next and adds a
number of tokens that is fixed for that transition, negative if the character joins tokens.
States are compiled when a text first reaches them and kept, up to a bound.

A long text is cut into chunks, each read on its own. A space after another character always begins
a token, so the state there is known: a chunk is mapped to what stands before its first such
place, the tokens up to its last one, and the rest. These maps compose, in any
grouping, to the count of the whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm import worker
from riskmart.llm.staging import ready

MAX_TOKENS = 4096
#: Characters of a chunk, and of texts that are read together.
CHUNK_CHARS = 1 << 18
READ_CHARS = 1 << 20
#: Compiled states that a worker keeps; those with a row in the table, and characters with a column there.
MAX_STATES = 200_000
TABLE_STATES = 120_000
TABLE_CHARS = 160
#: Longest word that is read in step with others.
WORD_CHARS = 48

SPACE = "▁"  # stands for a space in the vocabulary


class _State(dict):
    """Maps a character to the next state and the tokens added; missing entries are compiled."""

    __slots__ = ("open", "owner", "number")

    def __missing__(self, char: str) -> tuple[_State, int]:
        self[char] = found = self.owner.step(self.open, char)
        return found


class Transducer:
    """Counts the tokens of a byte-pair vocabulary with byte fallback, given as piece -> score.

    No piece may hold a space after another character.
    """

    def __init__(self, scores: dict[str, float]) -> None:
        self.scores = scores
        # Beginnings of longer pieces and all pieces; states share these strings.
        self.heads = {piece[:k]: piece[:k] for piece in scores for k in range(1, len(piece))}
        self.names = {piece: piece for piece in scores}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.states: dict[tuple, _State] = {}
        self.start = self.state((("", "", 0),))
        # Rows are states, columns are characters. An entry holds the next state's row and, in its lower six bits, the
        # tokens added plus 32. 0 is not compiled yet, and -1 has no place in the table.
        self.table = np.zeros((TABLE_STATES, TABLE_CHARS), np.int32)
        self.rows: list[_State] = []
        self.columns = np.zeros(0x110000, np.uint8)
        self.chars = [""]
        self._row(self.start)

    def state(self, open_: tuple) -> _State:
        found = self.states.get(open_)
        if found is None:
            if len(self.states) >= MAX_STATES:
                for old in self.states.values():
                    old.clear()
                self.states.clear()
            found = self.states[open_] = _State()
            found.open, found.owner, found.number = open_, self, -1
        return found

    def split(self, text: str) -> list[str]:
        """Tokens of a short text: join the best-ranked pair, the first of equals, until none is left."""
        parts = list(text)
        while True:
            ranked = [(-self.scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not ranked:
                return parts
            k = min(ranked)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def follows(self, before: str, token: str) -> bool:
        """Whether ``token`` can stand after ``before``, or anywhere if that is empty."""
        key = (before, token)
        found = self.pairs.get(key)
        if found is None:
            if len(self.pairs) >= MAX_STATES:
                self.pairs.clear()
            found = self.pairs[key] = self.split(before + token) == ([before, token] if before else [token])
        return found

    def step(self, open_: tuple, char: str) -> tuple[_State, int]:
        """``open_`` holds, for each prefix that a token may still reach back to, the text read since, the
        last token of the prefix, and the tokens added since."""
        if char not in self.scores:  # its bytes are tokens, and nothing joins with them
            return self.start, len(char.encode("utf-8", "surrogatepass"))
        token, added, reached = "", 0, []
        for since, before, tokens in open_:
            text = since + char
            if since == "" and char == SPACE and before[-1:] != SPACE:
                before = ""  # nothing joins across the start of a space
            if not token and text in self.scores and self.follows(before, text):
                token, added = self.names[text], 1 - tokens
            if text in self.heads:
                reached.append((self.heads[text], before, tokens))
        kept = [(text, before, tokens + added) for text, before, tokens in reached]
        return self.state((*kept, ("", token, 0))), added

    def read(self, text: str) -> int:
        """Tokens of a text that starts where a token starts, character by character."""
        state, total = self.start, 0
        for char in text:
            state, added = state[char]
            total += added
        return total

    def _row(self, state: _State) -> int:
        if state.number < 0 and len(self.rows) < TABLE_STATES:
            state.number = len(self.rows)
            self.rows.append(state)
        return state.number

    def _compile(self, row: int, column: int) -> None:
        state, added = self.step(self.rows[row].open, self.chars[column])
        number = self._row(state)
        self.table[row, column] = number << 6 | added + 32 if number >= 0 and -32 <= added < 32 else -1

    def _columns_of(self, codes: np.ndarray) -> np.ndarray:
        columns = self.columns[codes]
        if len(self.chars) < TABLE_CHARS and not columns.all():
            for code in np.unique(codes[columns == 0])[:TABLE_CHARS - len(self.chars)]:
                self.columns[code] = len(self.chars)
                self.chars.append(chr(code))
            columns = self.columns[codes]
        return columns

    def count_all(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text, all of which start where a token starts.

        A space after another character is a known state. So the words between such places
        are read side by side, one character of all words at a time. Words that are
        long, or that leave the table, are read on their own.
        """
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
        joined = "".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        begins = codes == ord(SPACE)
        begins[1:] &= codes[:-1] != ord(SPACE)
        begins[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(begins)
        sizes = np.diff(starts, append=len(codes))
        order = np.argsort(-sizes, kind="stable")
        first, length = starts[order], sizes[order]
        columns = self._columns_of(codes)
        state, total, own = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64), length > WORD_CHARS
        for k in range(min(WORD_CHARS, int(length.max(initial=0)))):
            n = int(np.searchsorted(-length, -k, side="left"))
            column = columns[first[:n] + k]
            found = self.table[state[:n], column]
            missing = np.flatnonzero((found == 0) & (column > 0))
            if len(missing):
                for pair in np.unique(state[missing] * TABLE_CHARS + column[missing]):
                    self._compile(*divmod(int(pair), TABLE_CHARS))
                found = self.table[state[:n], column]
            own[:n] |= found <= 0
            found = np.where(found > 0, found, 32)
            total[:n] += (found & 63) - 32
            state[:n] = found >> 6
        for k in np.flatnonzero(own):
            total[k] = self.read(joined[first[k]:first[k] + length[k]])
        sums = np.concatenate([[0], np.cumsum(total[np.argsort(order)])])
        return np.diff(sums[np.searchsorted(starts, bounds)])

    def count(self, text: str) -> int:
        """Tokens of one such text."""
        return int(self.count_all([text])[0])


def chunk_map(transducer: Transducer, text: str) -> tuple[str, int | None, str]:
    """What stands before the first safe start, the tokens from there to the last one, and the rest.

    Without such a place the whole text comes first, with no count.
    """
    safe = lambda k: text[k - 1] != SPACE
    first = text.find(SPACE, 1)
    while first > 0 and not safe(first):
        first = text.find(SPACE, first + 1)
    if first < 1:
        return text, None, ""
    last = text.rfind(SPACE)
    while not safe(last):
        last = text.rfind(SPACE, 0, last)
    return text[:first], transducer.count(text[first:last]), text[last:]


def compose(transducer: Transducer, left: tuple, right: tuple) -> tuple:
    """The map of two neighbouring chunks together."""
    if left[1] is None:
        joined = chunk_map(transducer, left[0] + right[0])
        if joined[1] is None:
            return joined[0], right[1], right[2]
        if right[1] is None:
            return joined
        return joined[0], joined[1] + transducer.count(joined[2]) + right[1], right[2]
    middle = left[2] + right[0]
    if right[1] is None:
        return left[0], left[1], middle
    return left[0], left[1] + transducer.count(middle) + right[1], right[2]


def _transducer(model) -> Transducer:
    """The transducer of a broadcast sentencepiece model, kept between the tasks of a worker."""
    def compiled() -> Transducer:
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model.value[1])
        usable = [k for k in range(pieces.get_piece_size())
                  if not (pieces.is_control(k) or pieces.is_unknown(k) or pieces.is_byte(k) or pieces.is_unused(k))]
        return Transducer({pieces.id_to_piece(k): pieces.get_score(k) for k in usable})
    return worker.keep(("transducer", model.value[0]), compiled)


def _in_turns(transducer: Transducer, texts: list[str]) -> Iterator[int]:
    """Tokens of each text, with a bounded number of characters read together."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= READ_CHARS:
            yield from transducer.count_all(held).tolist()
            held, size = [], 0
    if held:
        yield from transducer.count_all(held).tolist()


def _map_chunks(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(model)
        for batch in batches:
            texts = [t.replace(" ", SPACE) for t in batch.column("chunk").to_pylist()]
            if batch.column("alone")[0].as_py():
                found = [("", n, "") for n in _in_turns(transducer, texts)]
            else:
                found = [chunk_map(transducer, text) for text in texts]
            yield pa.record_batch([*(batch.column(c) for c in ("id", "row", "n_bytes", "at")),
                                   pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.int64()),
                                   pa.array([x[2] for x in found], pa.string())], ["id", "row", "n_bytes", "at", "head", "n", "tail"])
    return run


def _compose_chunks(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(model)
        for batch in batches:
            totals = []
            for maps in batch.column("maps"):
                maps = [(m["head"], m["n"], m["tail"]) for m in maps.as_py()]
                while len(maps) > 1:  # neighbours in pairs, so that no text is copied once for each chunk
                    maps = [compose(transducer, *maps[k:k + 2]) if k + 1 < len(maps) else maps[k] for k in range(0, len(maps), 2)]
                head, n, tail = maps[0]
                totals.append(transducer.count(head) + (n or 0) + transducer.count(tail))
            yield pa.record_batch([batch.column("id"), batch.column("n_bytes"), pa.array(totals, pa.int64())], ["id", "n_bytes", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                 max_tokens: int = MAX_TOKENS) -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    ``model_path`` is a sentencepiece byte-pair model, read by the driver. Special strings in a
    text are ordinary text, and no special tokens are added. A null or
    empty text has no tokens. Rows that repeat an id get a row each. Other columns are ignored.
    """
    spark = ready(docs.sparkSession)
    with open(model_path, "rb") as file:
        data = file.read()
    model = spark.sparkContext.broadcast((hash(data), data))
    kind = dict(docs.dtypes)[id_col]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # The tokenizer puts a space before a text.
    texts = texts.select("id", F.octet_length("text").cast("long").alias("n_bytes"), F.length("text").alias("chars"),
                         F.when(F.col("text") == "", "").otherwise(F.concat(F.lit(" "), "text")).alias("text"))
    whole = texts.where(F.col("chars") < CHUNK_CHARS).select(
        "id", F.lit(0).cast("long").alias("row"), "n_bytes", F.lit(0).alias("at"), F.lit(True).alias("alone"), F.col("text").alias("chunk"))
    chunks = (texts.where(F.col("chars") >= CHUNK_CHARS)
              .select("id", F.xxhash64("text").alias("row"), "n_bytes", "text",
                      F.explode(F.sequence(F.lit(0), F.floor(F.col("chars") / CHUNK_CHARS).cast("int"))).alias("at"))
              .select("id", "row", "n_bytes", "at", F.lit(False).alias("alone"),
                      F.substring("text", F.col("at") * CHUNK_CHARS + 1, F.lit(CHUNK_CHARS)).alias("chunk")))
    mapped = f"id {kind}, row long, n_bytes long, at int, head string, n long, tail string"
    short = whole.mapInArrow(_map_chunks(model), mapped).select("id", "n_bytes", F.col("n").alias("n_tokens"))
    maps = (chunks.repartition("id", "row", "at").mapInArrow(_map_chunks(model), mapped)
            .groupBy("id", "row", "n_bytes", "at").agg(F.count(F.lit(1)).alias("copies"), F.first(F.struct("head", "n", "tail")).alias("map"))
            .groupBy("id", "row", "n_bytes").agg(F.max("copies").alias("copies"), F.array_sort(F.collect_list(F.struct("at", "map"))).alias("all"))
            .select("id", "n_bytes", F.col("all.map").alias("maps"), F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))))
    long = maps.select("id", "n_bytes", "maps").mapInArrow(_compose_chunks(model), f"id {kind}, n_bytes long, n_tokens long")
    return short.unionAll(long).select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit"))
