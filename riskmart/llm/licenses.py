"""Licence scan of a file tree.

Texts are compared with templates by the cosine of sparse TF-IDF vectors without the commonest English words. Each template
has key words, so chosen that nothing without any of them can be similar enough. Wherever a text has one, the window of the
template's length that has it in the same place is compared, across line ends. SPDX tags name their licence themselves. A file without a statement inherits the licence of the nearest directory
above it that has a licence file. All of it is DataFrame expressions.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.staging import broadcast_if_small, written

SIMILARITY = 0.7

#: Statements by which files name their licence, titles of licences, and sentences from their bodies.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-1.1", "Licensed under the Apache Software License, Version 1.1"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    *((license_, f"Licensed under {name}") for license_, name in (
        ("MIT", "MIT"), ("Apache-2.0", "Apache 2.0"), ("ISC", "ISC"), ("MPL-2.0", "MPL 2.0"), ("GPL-2.0", "GPL 2.0"), ("GPL-3.0", "GPL 3.0"))),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("ISC", "Licensed under the ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    *((f"{short}-{version}", f"{name} General Public License{text}")
      for short, name, versions in (("GPL", "GNU", ("2.0", "3.0")), ("LGPL", "GNU Lesser", ("2.1", "3.0")), ("LGPL", "GNU Library", ("2.0",)),
                                    ("AGPL", "GNU Affero", ("3.0",)))
      for version in versions
      for text in (f", version {version.removesuffix('.0')}",
                   f" as published by the Free Software Foundation, either version {version.removesuffix('.0')} of the License")),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("MPL-1.1", "Mozilla Public License, version 1.1"),
    ("EPL-2.0", "Eclipse Public License, version 2.0"),
    ("EPL-1.0", "Eclipse Public License, version 1.0"),
    ("Zlib", "Licensed under the zlib License"),
    ("Zlib", "This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "endorse or promote products derived from this software without specific prior written permission"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    *((f"CC-{short}-{version}", text.format(version)) for version in ("3.0", "4.0") for short, text in (
        ("BY", "Creative Commons Attribution {} International License"), ("BY", "Licensed under CC BY {}"),
        ("BY-SA", "Creative Commons Attribution-ShareAlike {} International License"), ("BY-SA", "Licensed under CC BY-SA {}"),
        ("BY-NC", "Creative Commons Attribution-NonCommercial {} International License"), ("BY-NC", "Licensed under CC BY-NC {}"))),
    ("proprietary", "All rights reserved"),
)
#: Words and numbers that are common in any text; they are key words only where others don't suffice.
COMMON = ("as", "be", "by", "for", "from", "into", "no", "will", "0", "1", "2", "3", "4")
#: Counts only in files that name no other licence, since most licence texts say so, too.
LAST_RESORT = "proprietary"
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([._-].*)?$"
#: Words that say nothing about a licence and stand in most lines of any text.
STOP_WORDS = ("a", "all", "and", "any", "are", "in", "is", "of", "only", "or", "the", "this", "to", "under", "with")
_WORD = "[a-z0-9]+"
_SPDX = r"SPDX-License-Identifier:\s*\(?([A-Za-z0-9.+-]*[A-Za-z0-9])"


def key_words(weights: dict[str, float]) -> list[str]:
    """Words of a unit vector without any of which no other vector is similar enough."""
    keys, rest = [], 1.0
    for word in sorted(weights, key=lambda w: (w in COMMON, -weights[w], w)):
        if rest < SIMILARITY ** 2:
            break
        keys.append(word)
        rest -= weights[word] ** 2
    return keys


def template_vectors() -> tuple[list[tuple], dict[str, float], float]:
    """Rows (key word, its place, length, licence, weights of a unit vector), the rarity of words, and that of all others."""
    texts = [re.findall(_WORD, text.lower()) for _, text in TEMPLATES]
    counts = [Counter(w for w in words if w not in STOP_WORDS) for words in texts]
    spread = Counter(word for c in counts for word in c)
    rarity = {word: 1 + math.log((1 + len(counts)) / (1 + n)) for word, n in spread.items()}
    rows = []
    for (license_, _), words, c in zip(TEMPLATES, texts, counts):
        norm = math.sqrt(sum((n * rarity[w]) ** 2 for w, n in c.items()))
        weights = {w: n * rarity[w] / norm for w, n in c.items()}
        rows += [(key, words.index(key), len(words), license_, weights) for key in key_words(weights)]
    return rows, rarity, 1 + math.log(1 + len(counts))


def statements(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """(path, license, similarity): the licence whose template is most similar to a window of the file, if any is similar enough."""
    rows, rarity, other = template_vectors()
    reach, keys = max(length for _, _, length, _, _ in rows), sorted({key for key, *_ in rows})
    templates = F.broadcast(files.sparkSession.createDataFrame(rows, "key string, place int, length int, license string, weights map<string,double>"))
    texts = files.where(F.col(path_col).isNotNull()).select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    tagged = (texts.where(F.col("text").contains("SPDX-License-Identifier:"))
              .select("path", F.explode(F.regexp_extract_all("text", F.lit(_SPDX), 1)).alias("license"))
              .select("path", F.regexp_replace("license", "-(only|or-later)$|[+]$", "").alias("license"), F.lit(1.0).alias("similarity")))
    plain = F.regexp_replace(F.lower("text"), "licence", "license")
    edge = F.array_repeat(F.lit(""), reach)
    found = texts.where(F.col("text").rlike(r"(?i)\b(licence|" + "|".join(keys) + r")\b"))
    # Inside an array of one, a text is split into words once for all windows.
    near = F.flatten(F.transform(F.array(F.concat(edge, F.regexp_extract_all(plain, F.lit(_WORD), 0), edge)), lambda words: F.transform(
        F.filter(F.sequence(F.lit(1), F.size(words)), lambda at: F.element_at(words, at).isin(*keys)),
        lambda at: F.slice(words, at - reach, 2 * reach + 1))))
    windows = (found.select("path", F.explode(near).alias("near")).withColumn("key", F.element_at("near", reach + 1)).join(templates, "key")
               .select("path", "license", "weights", F.filter(F.slice("near", reach + 1 - F.col("place"), F.col("length")),
                                                              lambda w: ~w.isin(*STOP_WORDS)).alias("words")))
    rare = F.create_map(*(F.lit(x) for pair in rarity.items() for x in pair))
    value = lambda word: F.size(F.filter("words", lambda w: w == word)) * F.coalesce(F.element_at(rare, word), F.lit(other))
    total = lambda term: F.aggregate(F.array_distinct("words"), F.lit(0.0), lambda sum_, word: sum_ + term(word))
    product = total(lambda w: value(w) * F.coalesce(F.element_at("weights", w), F.lit(0.0)))
    similar = windows.select("path", "license", F.round(product / F.sqrt(total(lambda w: value(w) * value(w))), 6).alias("similarity"))
    return (similar.where(F.col("similarity") >= SIMILARITY).unionByName(tagged).groupBy("path")
            .agg(F.max(F.struct((F.col("license") != LAST_RESORT).alias("named"), "similarity", "license")).alias("best"))
            .select("path", "best.license", "best.similarity"))


def scan(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """(path, license, similarity, origin, directory) for every row of ``files``.

    ``origin`` is "statement" for a licence named in the file, "directory" for one inherited from ``directory``, the nearest
    one at or above the file that has a licence file, or null without any licence. Of several licence files in a
    directory, the most similar counts, then the last licence by name. Ties between templates go the same way. Null and empty texts
    state nothing; a null path has no licence. Rows that repeat a path share what any of them states. Other columns are ignored.
    """
    found = written(statements(files, path_col, text_col), "license-statements")
    directory = lambda path: F.regexp_replace(path, "/?[^/]*$", "")
    named = (found.where(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENSE_FILE)).groupBy(directory(F.col("path")).alias("directory"))
             .agg(F.max(F.struct("similarity", "license")).alias("given")))
    named = broadcast_if_small(written(named, "licensed-directories"))
    own = (files.select(F.col(path_col).alias("path")).join(found.withColumnsRenamed({"license": "stated", "path": "_path"}), F.col("path") == F.col("_path"), "left")
           .drop("_path"))
    homes = own.where("stated is null and path is not null").select(directory(F.col("path")).alias("home")).distinct()
    parts = F.split("home", "/")
    above = homes.select("home", F.explode(F.concat(F.array(F.lit("")), F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, F.lit(1), k), "/")))).alias("directory")).distinct()
    nearest = (above.join(named, "directory").groupBy("home").agg(F.max_by(F.struct("directory", "given"), F.length("directory")).alias("near")))
    out = own.withColumn("_home", F.when(F.col("stated").isNull(), directory(F.col("path")))).join(nearest, F.col("_home") == F.col("home"), "left")
    return out.select(F.col("path").alias(path_col), F.coalesce("stated", "near.given.license").alias("license"),
                      F.coalesce("similarity", "near.given.similarity").alias("similarity"),
                      F.when(F.col("stated").isNotNull(), "statement").when(F.col("near").isNotNull(), "directory").alias("origin"),
                      F.col("near.directory").alias("directory"))
