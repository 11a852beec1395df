"""Line deduplication: drop boilerplate lines that many documents share.

Lines are compared by a 128-bit hash of their trimmed, lower-cased text, so
whole lines never leave their document. A grouped count gives the documents
that hold each line and the largest id among them. The positions of lines to drop
go back to their documents, which are put together again without them. All of
it is DataFrame expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.llm.staging import broadcast_if_small, written

MIN_CHARS = 20
MIN_DOCUMENTS = 3


def _key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(" \t\n\r\x0b\x0c")), string.ascii_uppercase, string.ascii_lowercase)


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(id, n_lines, n_dropped, text) for every row of ``docs``.

    Lines end at line feeds; a null or empty text is one empty line. A line whose key has at
    least ``min_chars`` characters and is in at least ``min_documents`` documents stays only in
    the one with the largest id, where all its repeats stay. Rows that repeat an id count as
    one document and get a row each. Rows with a null id lose no line. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = texts.select("id", F.xxhash64("text").alias("row"), F.split("text", "\n", -1).alias("lines"))
    lines = (rows.where("id is not null").select("id", "row", F.posexplode("lines").alias("at", "line"))
             .select("id", "row", "at", _key("line").alias("key")).where(F.length("key") >= min_chars)
             .select("id", "row", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    shared = written(lines.groupBy("h1", "h2").agg(F.countDistinct("id").alias("n"), F.max("id").alias("keeper"))
                     .where(F.col("n") >= min_documents).select("h1", "h2", "keeper"), "shared-lines")
    dropped = (lines.join(broadcast_if_small(shared), ["h1", "h2"]).where("id < keeper")
               .groupBy("id", "row").agg(F.collect_set("at").alias("gone")))
    kept = F.when(F.col("gone").isNull(), F.col("text")).otherwise(
        F.array_join(F.filter(F.split("text", "\n", -1), lambda _, at: ~F.array_contains("gone", at)), "\n"))
    return (texts.withColumn("row", F.xxhash64("text")).join(dropped, ["id", "row"], "left")
            .select(F.col("id").alias(id_col),
                    (F.length("text") - F.length(F.translate("text", "\n", "")) + 1).cast("long").alias("n_lines"),
                    F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"), kept.alias("text")))
