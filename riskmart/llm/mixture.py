"""Mixing sources to target weights by systematic sampling.

Each source has a weight, and the weights share the size of the whole corpus.
No source gives more than three times its own size; what it can't give goes to the others by weight.
A source's target over its size is the number of copies expected of each of
its documents. These expectations add up along the source, from its shortest document to its longest,
starting at one random offset, and a document is taken once for each whole number that
the sum passes in it. So each source gives documents of all lengths in proportion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.llm.staging import written
from riskmart.operators.numbering import number_rows

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
#: Random offsets tried for each source; the one whose documents come nearest to the target is used.
OFFSETS = 32


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target) from one row per source with its ``source_size``.

    The windows run over that table alone, which holds a row for each source.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))) + 1).cast("int"))
    limits = sizes.withColumn("_weight", weight.cast("double")).withColumn("_most", F.lit(float(most)) * F.col("source_size"))
    # Sources that reach their limit come first, so the share of the others follows from sums before and after each source.
    filled = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("_most").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("_weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    share = (F.sum("source_size").over(everything) - before) / after
    return (limits.withColumn("_share", share).withColumn("_share", F.max("_share").over(everything))
            .select("source", "source_size", F.least(F.col("_most"), F.col("_share") * F.col("_weight")).alias("target")))


def _copies(offset: Column, most: int) -> Column:
    passed = F.floor((F.col("_rank") + 1) * F.col("_rate") + offset) - F.floor(F.col("_rank") * F.col("_rate") + offset)
    return F.least(passed, F.lit(most)).cast("long")


def sample_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES, seed: int = 42) -> DataFrame:
    """(id, size, source_size, target, copies) for every row of ``docs``.

    ``size`` is the number of words, 0 for a null text. ``copies`` is how often the mix takes the document, at most
    ``most`` times. A null source is a source of its own, the last one. The same rows and seed give the same
    result, however they are partitioned. Rows that repeat an id are sampled on their own. Other columns are ignored.
    """
    return _sampled(docs, F.lit(0), id_col, text_col, source_col, weights, most, seed).drop("_row")


def _sampled(docs: DataFrame, row: Column, id_col: str, text_col: str, source_col: str,
             weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES, seed: int = 42) -> DataFrame:
    """The result of ``sample_sources`` with the key ``row`` of each row as ``_row``; rows alike in id and size are in its order."""
    sized = docs.select(F.col(id_col).alias("id"), row.alias("_row"), F.col(source_col).alias("source"),
                        F.coalesce(F.regexp_count(F.col(text_col), F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long").alias("size"))
    ordered = written(number_rows(sized, [F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64("id", F.lit(seed)), F.col("id"), F.col("_row")],
                                  "_place", start=0), "sizes")
    sources = written(ordered.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("_place").alias("_first")), "sources")
    targets = sources.join(source_targets(sources.select("source", "source_size"), weights, most)
                           .select(F.col("source").alias("_named"), "target"), F.col("source").eqNullSafe(F.col("_named")))
    targets = targets.select(F.col("source").alias("_of"), "source_size", "target", "_first",
                             F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("_rate"))
    ranked = ordered.join(targets, F.col("source").eqNullSafe(F.col("_of"))).withColumn("_rank", F.col("_place") - F.col("_first"))
    begin = F.pmod(F.xxhash64("_of", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    offset = lambda k: F.pmod(begin + k / OFFSETS, F.lit(1.0))
    tried = ranked.groupBy("_of", "target").agg(*(F.sum(F.col("size") * _copies(offset(k), most)).alias(f"_{k}") for k in range(OFFSETS)))
    best = tried.select(F.col("_of").alias("_tried"), F.array_min(F.array(*(
        F.struct(F.abs(F.col(f"_{k}") - F.col("target")).alias("off"), F.lit(k).alias("k")) for k in range(OFFSETS))))["k"].alias("_k"))
    chosen = ranked.join(best, F.col("source").eqNullSafe(F.col("_tried")))
    return chosen.select("_row", F.col("id").alias(id_col), "size", "source_size", "target", _copies(offset(F.col("_k")), most).alias("copies"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with each row as often as the mix takes its document, also rows with a null id or one that others have, too."""
    # Written once, so that the row numbers stay the same in both reads.
    rows = written(docs.withColumn("_mixed", F.monotonically_increasing_id()), "numbered")
    taken = _sampled(rows, F.col("_mixed"), id_col, text_col, source_col).where("copies > 0").select("_row", "copies")
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("_copy")
    return rows.join(taken, F.col("_mixed") == F.col("_row")).select(*(rows[c] for c in docs.columns), times).drop("_copy")
