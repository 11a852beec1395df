"""Corpus operators against brute force, exact round trips and held-out labels.

All texts are made up for the tests. They include null and empty texts, repeated rows, columns with names that the
operators use themselves, and no rows at all.
"""

from __future__ import annotations

import binascii
import os
import random
import re
import sys
from types import SimpleNamespace

import numpy as np
import pytest

from riskmart.llm import (cover_tree, decontaminate, jaccard_join, licenses, line_dedup, mixture, quality, substring_dedup,
                          token_counts, token_store)
from riskmart.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, id long, row long, n long"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdeéno") for _ in range(rng.randint(2, 9))) for _ in range(n)]


BASE = words(1, 80)
TEXTS = [None, "", "  ", "one two", "one  TWO", " ".join(BASE), " ".join(BASE).upper().replace("É", "é"), " ".join([*BASE[:75], "changed"]),
         " ".join([*words(2, 60), *BASE[:60]]), " ".join(words(3, 3000)), "a<|endoftext|>b  <s> \t漢字 Ａ\x01 it's", "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, f"s{k % 3}" if k % 4 else None, 7, 7, 7) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 140)] + [(5, 5), (None, 3)]
    found = {r[0]: r[1] for r in connected_components(spark.createDataFrame(links, "a long, b long").repartition(7), "a", "b").collect()}
    assert found == {k: 0 for k in range(61)} | {k: 100 for k in range(100, 140)}


def test_jaccard_join_equals_all_pairs(docs, none):
    sets = []
    for text in TEXTS:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: group.index(g) for g in group}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs.unionAll(docs.where("doc_id = 3"))).collect()}
    assert got == {k: (len(s), least[group[k]]) for k, s in enumerate(sets)}
    assert jaccard_join.near_duplicates(none).count() == 0
    assert {r.doc_id for r in jaccard_join.keep_one_of_each(docs).collect()} == set(least.values())


def test_one_row_of_repeated_rows_stays(spark):
    one, other = " ".join(BASE), " ".join(words(4, 60))
    rows = [(1, one, "a")] * 5 + [(2, one, "a"), (2, other, "b"), (3, "", "c"), (3, "", "c"), (None, "no id", "d"), (7, " ".join(words(5, 60)), "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    got = sorted(jaccard_join.keep_one_of_each(docs).collect(), key=str)
    assert got == sorted({r for r in docs.collect() if (r.doc_id, r.text) != (2, one)}, key=str)


def test_tiles_of_a_split_cluster_give_the_same_groups(docs, monkeypatch):
    whole = {tuple(r) for r in jaccard_join.near_duplicates(docs).collect()}
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 100)
    assert {tuple(r) for r in jaccard_join.near_duplicates(docs).collect()} == whole


def test_sets_with_one_phrase_in_common_do_not_meet():
    rng = np.random.default_rng(5)
    phrase = rng.integers(0, 1 << 62, 200).astype(np.uint64)
    keys = np.concatenate([[*rng.integers(0, 1 << 62, 30).astype(np.uint64), *phrase[k:k + 2]] for k in range(199)] + [phrase[:32]] * 2)
    sets = np.repeat(np.arange(201), 32)
    shared = {}
    for a, b, n, least in jaccard_join.paired_sets(keys.astype(np.uint64), sets, np.full(len(sets), 85), 75):
        for pair in zip(a.tolist(), b.tolist(), n.tolist(), least.tolist()):
            shared[pair[:2]] = (shared.get(pair[:2], (0,))[0] + pair[2], pair[3])
    assert {pair for pair, (n, least) in shared.items() if n >= least} == {(199, 200)}


def test_pairs_do_not_grow_with_the_square_of_a_group():
    rng = np.random.default_rng(7)
    shingles = rng.integers(0, 1 << 62, 40).astype(np.uint64)
    held = [rng.permutation(shingles)[:36] for _ in range(30)]
    keys, sets, sizes = np.concatenate(held), np.repeat(np.arange(1, 31), 36), np.full(30 * 36, 100)
    met, shared = {1}, {}
    for a, b, n, least in jaccard_join.paired_with_first(keys, sets, sizes, 75):
        shared |= dict(zip(zip(a.tolist(), b.tolist()), zip(n.tolist(), least.tolist())))
    assert len(shared) < 4 * 30
    met |= {b for (a, b), (n, least) in shared.items() if a == 1 and n >= least}
    assert met == set(range(1, 31))
    assert not sum(len(a) for a, *_ in jaccard_join.paired_sets(keys, sets, sizes, 75, np.ones(len(sets), np.int64)))
    # Sets of other groups still meet.
    apart = jaccard_join.paired_sets(keys, sets, sizes, 75, np.where(sets == 30, 0, 1))
    assert {pair for a, b, *_ in apart for pair in zip(a.tolist(), b.tolist())} == {(k, 30) for k in range(1, 30)}


def test_linked_sets_share_enough_leading_shingles_in_any_order():
    rng = np.random.default_rng(6)
    for percent in (10, 50, 75, 100):
        for _ in range(200):
            both, one, other = rng.integers(1, 60), rng.integers(0, 12), rng.integers(0, 12)
            if 100 * both >= percent * (both + one + other):
                order = rng.permutation(both + one + other)
                a, b = (np.sort(order[k]) for k in (slice(0, both + one), np.r_[0:both, both + one:len(order)]))
                common = np.intersect1d(*(x[:jaccard_join.leading_shingles(len(x), percent)] for x in (a, b)))
                assert len(common) >= jaccard_join.least_shared(min(len(a), len(b)), percent)


def test_leaks_are_found_in_any_number_of_blocks(spark, docs, none, monkeypatch):
    items = spark.createDataFrame([(1, " ".join(BASE[20:40])), (1, " ".join(BASE[20:40])), (2, "ONE two"), (3, None), (None, "xx yy"), (10, " ".join(BASE[30:41]))],
                                  "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.find_leaks(docs, items).collect()}
    assert found[3] == (2, 2, ["2"]) and found[4] == (2, 2, ["2"]) and found[0] == (0, 0, [])
    assert found[5] == (80, 21, ["1", "10"]) and found[8][1:] == (21, ["1", "10"]) and found[9][1] == 0
    monkeypatch.setattr(decontaminate, "PATTERN_BYTES", 100)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.find_leaks(docs, items).collect()} == found
    assert decontaminate.find_leaks(none, items).count() == 0 and decontaminate.drop_leaks(docs, items.limit(0)).count() == len(TEXTS)


def test_window_search_equals_plain_comparison():
    rng = random.Random(7)
    for length in (1, 2, 3, 5, 10) * 12:
        some = rng.sample([b"a", b"B", b"\xc3\xa9x", b"9", b"dd"], rng.randint(1, 5))
        text = lambda most: b", ".join(rng.choices(some, k=rng.randint(0, most)))
        texts, items = [text(30) for _ in range(6)], [text(14) for _ in range(4)]
        words, hashes = decontaminate.hashed_words(texts)
        found = sorted((t, at, s.length, k) for s in decontaminate.compile_windows(items, length) for t, at, held in s.find(words, hashes) for k in held)
        plain = set()
        for k, item in enumerate(map(decontaminate.words_of, items)):
            size = min(length, len(item))
            windows = [item[i:i + size] for i in range(len(item) - size + 1)] if size else []
            plain |= {(t, at, size, k) for t, doc in enumerate(map(decontaminate.words_of, texts)) for at in range(len(doc)) if doc[at:at + size] in windows}
        assert found == sorted(plain)


def test_shared_lines_stay_in_the_last_document(spark, none):
    line = "A line that several documents share"
    rows = [(1, f"{line}\nown"), (2, f"  {line.upper()}\t\n{line}"), (3, f"x\n{line}\n{line}\n"), (4, "short\nshort"), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r[0]: tuple(r[1:]) for r in line_dedup.drop_shared_lines(docs).collect()}
    assert got == {1: (2, 1, "own"), 2: (2, 2, ""), 3: (4, 0, f"x\n{line}\n{line}\n"), 4: (2, 0, "short\nshort"), 5: (1, 0, ""), 6: (1, 0, "")}
    assert line_dedup.drop_shared_lines(none).count() == 0


def test_mix_comes_near_its_targets(spark, none):
    rows = [(k, " ".join(["w"] * (1 + k % 37)), ("a", "b", None)[k % 7 % 3]) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    got = mixture.sample_sources(docs).collect()
    for source_size, target in {(r.source_size, r.target) for r in got}:
        taken = sum(r.size * r.copies for r in got if r.target == target)
        assert abs(taken - target) < 0.02 * target and target <= 3 * source_size
    assert abs(sum(t for _, t in {(r.source_size, r.target) for r in got}) - sum(r.size for r in got)) < 1e-3
    assert max(r.copies for r in got) <= 3
    assert sorted(mixture.sample_sources(docs.repartition(2)).collect()) == sorted(got)
    assert mixture.mix(docs).count() == sum(r.copies for r in got)
    assert mixture.sample_sources(none).count() == 0


def test_mix_takes_rows_with_null_and_repeated_ids(spark):
    # In each source, most words are in rows with a null id or with one that all of them have.
    rows = [((None, 5)[k % 2] if k % 10 else k, " ".join(["w"] * (1 + k % 37)), ("a", "b")[k % 7 % 2], k) for k in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n long").repartition(5)
    targets = {r.source_size: r.target for r in mixture.sample_sources(docs).collect()}
    mixed = mixture.mix(docs).collect()
    for source in "ab":
        target = targets[sum(1 + r[3] % 37 for r in rows if r[2] == source)]
        assert abs(sum(len(r.text.split()) for r in mixed if r.source == source) - target) < 0.02 * target
    assert set(map(tuple, mixed)) <= set(rows) and {r.doc_id for r in mixed} >= {None, 5}


def test_token_counts_equal_the_library(docs, none, monkeypatch):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    want = {k: len(library.encode(t or "")) for k, t in enumerate(TEXTS)}
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()} == want
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", 50)  # most texts now take several chunks
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()} == want
    assert token_counts.count_tokens(none, path).count() == 0


def test_stored_ids_are_those_of_the_library(spark, docs, none, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, want, at = Tokenizer.from_file(path), {}, 0
    for k, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_store.END_ID]
        want[k] = (at, len(ids), binascii.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    token_store.write_tokens(docs, str(tmp_path / "ids"), path)
    assert {r[0]: tuple(r[1:]) for r in token_store.read_documents(spark, str(tmp_path / "ids")).collect()} == want
    token_store.write_tokens(none, str(tmp_path / "none"), path)
    assert token_store.read_documents(spark, str(tmp_path / "none")).count() == 0


def test_signs_beyond_ascii_keep_their_ids_beside_commas_and_full_stops():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["“ja”, sagte er.", "warte…, gut", "price 5€.", "«non», dit-il", "été, déjà.", "漢字。, a.", "plain, text. 3,5 or 4.", "a , b . c",
             "It's I'LL 'tis", "x²+¾ _a_", "ŉ İ ß", "a\x1cb", "<|endoftext|>x", "x" * 100]
    want = [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert token_store.WordIds(library).encode(texts) == want


def test_kept_words_leave_a_worker_its_memory():
    token = SimpleNamespace(id=7)
    held = token_store.WordIds(SimpleNamespace(model=SimpleNamespace(tokenize=lambda _: [token])))
    for k in range(600_000):
        assert held[f"word{k}"] == b"\x07\0\0\0"
    assert sys.getsizeof(held) + sum(sys.getsizeof(word) + sys.getsizeof(ids) for word, ids in held.items()) < 50 << 20


def test_packed_ids_come_back():
    ids = np.random.default_rng(1).integers(0, 2**32, 1000, dtype=np.uint32)
    assert (token_store.unpack(*token_store.pack(ids, block=64)) == ids).all() and len(token_store.unpack([], b"")) == 0


def test_quality_is_learnt(spark, none):
    rows = [(k, " ".join(words(k, 40)) if k % 3 else " ".join(w + "!!" for w in words(k, 40)), min(1, k % 3)) for k in range(600)]
    docs = spark.createDataFrame([*[r[:2] for r in rows], (9000, None), (9001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(3, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.score(docs, quality.train(docs, labels)).collect()}
    held = [r for r in rows if binascii.crc32(str(r[0]).encode()) % 5 == 0]
    assert np.mean([got[k].predicted == label for k, _, label in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in got.values()) and got[9000].score == got[9001].score
    assert quality.score(none, quality.train(none, labels)).count() == 0


def test_repeated_passages_are_cut_and_other_text_stays(spark, docs, none):
    passage = " ".join(words(50, 70))
    rows = [(k, f"{' '.join(words(100 + k, 50))} {passage} {' '.join(words(200 + k, 50))}") for k in range(4)]
    rows += [(9, " ".join(words(300, 90))), (10, None), (11, ""), (12, rows[0][1])]
    got = {r.doc_id: r for r in substring_dedup.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    assert got[0].text == rows[0][1] and got[9].text == rows[4][1] and got[10].text == got[11].text == got[12].text == ""
    assert all(got[k].has_repeats and len(got[k].text) < len(rows[k][1]) - 150 for k in (1, 2, 3))
    assert substring_dedup.cut_repeats(none).count() == 0 and substring_dedup.cut_repeats(docs).count() == len(TEXTS)


def test_passages_of_fifty_one_words_are_found_at_any_offset(spark):
    rng, rows = random.Random(8), []
    for k in range(400):
        passage = " ".join(words(1000 + k, 51)) if k % 20 else " ".join(["".join(words(1000 + k, 2))] * 51)
        rows += [(2 * k + j, " ".join([*words(5000 + 2 * k + j, rng.randint(0, 90)), passage, *words(9000 + 2 * k + j, rng.randint(0, 90))])) for j in (0, 1)]
    got = {r.doc_id: r.has_repeats for r in substring_dedup.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [k for k in range(400) if not got[2 * k + 1]] == []


def test_licences_are_stated_or_inherited(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/b/code", "text\n  licensed under the apache license, version 2.0\n"), ("a/b/c/other", "nothing"),
        ("a/b/c/LICENSE.txt", None), ("d/file", "A licence to nothing"), ("top", ""), (None, "All rights reserved.")], "path string, text string")
    got = {r.path: (r.license, r.origin, r.directory) for r in licenses.scan(files).collect()}
    assert got == {"a/LICENSE": ("MIT", "statement", None), "a/b/code": ("Apache-2.0", "statement", None), "a/b/c/other": ("MIT", "directory", "a"),
                   "a/b/c/LICENSE.txt": ("MIT", "directory", "a"), "d/file": (None, None, None), "top": (None, None, None), None: (None, None, None)}
    assert licenses.scan(files.limit(0)).count() == 0


def test_usual_headers_and_licence_files_are_recognised(spark):
    texts = {
        "Copyright (c) 2020 Acme Inc. All rights reserved.": "proprietary",
        "MIT License\n\nCopyright (c) 2020 A\n\nPermission is hereby granted, free of charge, to any person obtaining\na copy of this software and associated files": "MIT",
        "This project is released under the MIT License. See the LICENSE file for details.": "MIT",
        '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance': "Apache-2.0",
        "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991": "GPL-2.0", "GNU General Public License, version 3": "GPL-3.0",
        "under the terms of the GNU Lesser General Public License\n * as published by the Free Software Foundation; either\n * version 2.1 of the License": "LGPL-2.1",
        "subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": "MPL-2.0",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided": "ISC",
        "Copyright A. All rights reserved.\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided": "BSD-2-Clause",
        "// SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "Er kam mit in die Stadt; a driving license is needed, with permission of the public": None}
    files = spark.createDataFrame([(f"{k}/file", "some words\n" + t) for k, t in enumerate(texts)], "path string, text string")
    got = {int(r.path.split("/")[0]): r.license for r in licenses.scan(files).collect()}
    assert [got[k] for k in range(len(texts))] == list(texts.values())


def test_embedding_links_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    vectors = [centres[k % 12] + rng.normal(size=16) * (0.02 if k % 3 else 0.15) for k in range(400)]
    rows = [(k, [float(x) for x in v], k % 12 % 2) for k, v in enumerate(vectors)]
    rows += [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, rows[0][1], None), (904, [], 0), (905, [1.0], 0)]
    unit = np.stack(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    label = np.arange(400) % 12 % 2
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(400, dtype=bool)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for block in (cover_tree.BLOCK_ROWS, 40):  # one block for each label, then many cells and blocks
        monkeypatch.setattr(cover_tree, "BLOCK_ROWS", block)
        got = {r.vec_id: r for r in cover_tree.near_duplicates(frame).collect()}
        assert [got[k].n_links for k in range(400)] == linked.sum(axis=1).tolist()
        assert all(got[k].component_id == got[j].component_id for k, j in np.argwhere(linked).tolist())
        assert all(got[k].n_links == 0 and got[k].kept for k in range(900, 906))


def test_short_statements_are_found_in_running_text(spark):
    texts = {"see above. Licensed under MIT, by the team": "MIT", "this file is licensed under Apache 2.0 and others": "Apache-2.0", "Mit dem Rad": None,
             "it is licensed under the zlib license since": "Zlib", "mit": None, "released in 2.0 for 1 person": None}
    files = spark.createDataFrame([(f"{k}/file", t) for k, t in enumerate(texts)], "path string, text string")
    got = {int(r.path.split("/")[0]): r.license for r in licenses.scan(files).collect()}
    assert [got[k] for k in range(len(texts))] == list(texts.values())


def test_the_pipeline_judges_texts_whatever_their_ids(spark, docs):
    rows = [(1, " ".join(BASE[:30]), "s"), (1, " ".join(words(8, 30)), "s"), (None, " ".join(BASE[5:40]), "s"), (None, " ".join(words(9, 30)), "s"), (2, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    items = spark.createDataFrame([("q", " ".join(BASE[10:25]))], "item_id string, text string")
    kept = decontaminate.drop_leaks(frame, items).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([rows[1], rows[3], rows[4]], key=repr)
    trained = quality.train(frame, spark.createDataFrame([(2, 0)], "doc_id long, quality int"))
    weights = np.random.default_rng(1).normal(size=len(trained)) * 9
    numbered = spark.createDataFrame([(k, r[1]) for k, r in enumerate(rows)], "doc_id long, text string")
    good = [rows[r.doc_id] for r in quality.score(numbered, weights).where("predicted = 1").collect()]
    assert 0 < len(good) < len(rows)
    assert sorted(map(tuple, quality.keep_good(frame, weights).collect()), key=repr) == sorted(good, key=repr)
