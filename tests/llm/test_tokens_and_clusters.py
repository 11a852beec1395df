"""Packing, token alignment and clustering against plain versions over small tables.

All texts and vectors are made up for the tests. They include null and empty texts, repeated rows, columns with names that
the operators use themselves, and no rows at all.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskmart.llm import alignment, centroids, packing
from riskmart.llm.byte_pairs import LONG_RUN, BytePairs

SCHEMA = "doc_id long, text string, item long, row long, length long, pair long"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeéno.,") for _ in range(rng.randint(1, 9))) for _ in range(n))


TEXTS = [None, "", " ", "one two", "one two", words(1, 40), words(2, 400), words(3, 90), words(3, 90), "a<|endoftext|>b  <s> \t漢字 Ａ\x01 it's\n\n",
         "a▁b", "x" * 700, "😀 é́ <0x41>", " two  spaces ", words(4, 7), words(5, 33)]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, 7, 7, 7, 7) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], rows[5], (None, "no id", 7, 7, 7, 7)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_byte_pairs_equal_the_library(library):
    with open(path("byte_bpe_50k.json"), encoding="utf-8") as file:
        pairs = BytePairs(file.read())
    run = " " * LONG_RUN
    texts = [t for t in TEXTS if t] + [run, run + "a", "a" + run + "\n", "a\n" + run + "<|endoftext|>" + run + "b", "I'll 'S x²\x1c 　y"]
    for special in (True, False):
        library.encode_special_tokens = not special
        assert [pairs.encode(t, special).tolist() for t in texts] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    library.encode_special_tokens = False


@pytest.mark.parametrize("size", [64, 1024])
def test_packed_sequences_hold_every_document_once(docs, none, library, size):
    pieces = packing.cut_documents(docs, path("byte_bpe_50k.json"), size)
    placed = packing.best_fit(pieces, size)
    rows = pieces.join(placed, "item").collect()
    assert len(rows) == pieces.count()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert 1 <= r.length <= size and len(r.ids) == 4 * r.length and (r.piece == 0 or r.length == size)
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for k, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        found = sorted(by_doc[k], key=lambda r: r.piece)[::3 if k == 5 else 1]  # one document is there three times
        assert b"".join(r.ids for r in found) == np.array(ids, "<u4").tobytes()
        assert [r.start for r in found] == np.cumsum([0, *(r.length for r in found)])[:-1].tolist()
    for held in by_sequence.values():
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == np.cumsum([0, *(r.length for r in held)])[:-1].tolist()
        assert sum(r.length for r in held) <= size
    sequences = {r.sequence_id: r.ids for r in packing.packed_sequences(pieces, placed).collect()}
    assert sequences == {k: b"".join(r.ids for r in held) for k, held in by_sequence.items()}
    assert packing.best_fit(packing.cut_documents(none, path("byte_bpe_50k.json")), size).count() == 0


def test_rounds_come_close_to_best_fit_one_by_one(spark):
    rng = np.random.default_rng(3)
    lengths = np.clip(rng.lognormal(4.5, 1, 3000).astype(int), 1, 1024).tolist() + [1024] * 20 + [333] * 500
    placed = packing.best_fit(spark.createDataFrame(list(enumerate(lengths)), "item long, length long"))
    room, n = [], 0
    for length in sorted(lengths, reverse=True):  # the least room that holds it, else a new sequence
        fits = [k for k, free in enumerate(room) if free >= length]
        at = min(fits, key=room.__getitem__) if fits else len(room)
        room[at:at + 1] = [(room[at] if fits else 1024) - length]
    n = placed.select("sequence_id").distinct().count()
    assert placed.count() == len(lengths) and n <= 1.01 * len(room)


def plain_alignment(library):
    """Tokens, groups and links of each text, one byte range at a time."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    with open(path("byte_bpe_50k.json"), encoding="utf-8") as file:
        sizes = BytePairs(file.read()).sizes
    out = []
    for text in [*TEXTS, TEXTS[5], TEXTS[5], "no id"]:
        if not text or "▁" in text:
            out.append(None)
            continue
        library.encode_special_tokens = True
        a, b = library.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
        library.encode_special_tokens = False
        size_b = [1 if model.is_byte(k) else len(model.id_to_piece(k).replace("▁", " ").encode()) for k in b]
        ends_a, ends_b = np.cumsum(sizes[a]).tolist(), np.cumsum(size_b).tolist()
        assert ends_a[-1] == ends_b[-1] == len(text.encode()) + 1
        links = [(x, y) for x, end, n in zip(a, ends_a, sizes[a]) for y, end_b, n_b in zip(b, ends_b, size_b) if end > end_b - n_b and end_b > end - n]
        groups, low = [], 0
        for cut in sorted(set(ends_a) & set(ends_b)):
            groups.append("|".join(",".join(str(x) for x, end in zip(ids, ends) if low < end <= cut) for ids, ends in ((a, ends_a), (b, ends_b))))
            low = cut
        out.append((len(a), len(b), groups, links))
    return out


def test_alignment_equals_all_overlaps(docs, none, library):
    found = plain_alignment(library)
    count = Counter(link for f in found if f for link in f[3])
    most = {b: max(n for (_, y), n in count.items() if y == b) for _, b in count}
    want = []
    for f in found:
        want.append((0, 0, 0, 0, "", 0, 0) if not f else (
            f[0], f[1], len(f[2]), len(f[3]), hashlib.sha256(";".join(f[2]).encode()).hexdigest(),
            sum(count[link] == most[link[1]] for link in f[3]), sum(count[link] for link in f[3])))
    ids = [*range(len(TEXTS)), 5, 5, None]
    aligned = alignment.align_tokens(docs, path("byte_bpe_50k.json"), path("piece_bpe_32k.model"))
    counts = alignment.pair_counts(aligned)
    for common in (alignment.COMMON_PAIRS, 50, 1):  # all pairs are broadcast, some, or none but one
        got = [tuple(r) for r in alignment.score_links(aligned, counts, common).collect()]
        assert sorted(got, key=repr) == sorted([(k, *w) for k, w in zip(ids, want)], key=repr)
    empty = alignment.align_tokens(none, path("byte_bpe_50k.json"), path("piece_bpe_32k.model"))
    assert alignment.score_links(empty, alignment.pair_counts(empty)).count() == 0


def test_clusters_equal_plain_k_means(spark, monkeypatch):
    rng = np.random.default_rng(8)
    near = rng.normal(size=(6, 64)) * 0.2
    vectors = [(near[k % 6] + rng.normal(size=64) * 0.05).astype(np.float32).tolist() for k in range(500)] + [[0.125] * 64] * 60
    odd = [None, [], [1.0] * 63, [float("nan")] * 64, [float("inf")] * 64, [None] * 64]
    rows = [(k, v, 1) for k, v in enumerate([*vectors, *odd])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, row long").repartition(5)
    x = np.floor(1024 * np.array(vectors, np.float64)).astype(np.int64)
    first = sorted(range(len(x)), key=lambda k: hashlib.sha256(f"3:{k}".encode()).hexdigest())[:8]
    c = x[first].copy()
    for _ in range(10):
        cluster = ((x[:, None] - c) ** 2).sum(axis=2).argmin(axis=1)
        for k in set(cluster.tolist()):
            c[k] = x[cluster == k].sum(axis=0) // (cluster == k).sum()
    distance = ((x[:, None] - c) ** 2).sum(axis=2)
    want = {k: (int(d.argmin()), int(d.min())) for k, d in enumerate(distance)}
    inertia = Counter()
    for k, d in want.values():
        inertia[k] += d
    for block in (centroids.BLOCK_ROWS, 7):
        monkeypatch.setattr(centroids, "BLOCK_ROWS", block)
        found, final = centroids.cluster_vectors(frame)
        assert (final == c).all()
        got = centroids.with_totals(found, final).collect()
        assert {r.vec_id: (r.cluster, r.distance) for r in got} == want and len(got) == len(want)
        assert all((r.cluster_inertia, r.inertia) == (inertia[r.cluster], sum(inertia.values())) for r in got)
        assert all(r.centroid_sha256 == hashlib.sha256(",".join(map(str, c[r.cluster])).encode()).hexdigest() for r in got)
    assert centroids.with_totals(*centroids.cluster_vectors(frame.where(F.col("vec_id") >= len(vectors)))).count() == 0
    few, final = centroids.cluster_vectors(frame.where("vec_id < 2"))
    assert len(final) == 2 and few.agg(F.sum("distance")).first()[0] == 0


def test_a_box_leaves_out_only_far_centroids_and_neighbours_share_blocks():
    rng = np.random.default_rng(2)
    vectors, c = rng.integers(0, 100, (300, 3)), rng.integers(0, 100, (12, 3))
    everywhere = centroids.nearest(vectors, c, np.arange(12))
    for k in range(0, 300, 10):
        part = vectors[k:k + 10]
        some = centroids.candidates(part.min(axis=0), part.max(axis=0), c)
        assert all((a == b[k:k + 10]).all() for a, b in zip(centroids.nearest(part, c, some), everywhere))
    grid = np.stack(np.meshgrid(*[np.arange(4)] * 3), axis=-1).reshape(-1, 3)
    curve = grid[np.argsort(np.array(centroids.hilbert_keys(grid)))]
    assert (abs(np.diff(curve, axis=0)).sum(axis=1) == 1).all()  # each cell is a neighbour of the one before
