"""Each corpus operator applied to its whole table: functions of (spark, data folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.llm import (alignment, centroids, cover_tree, decontaminate, jaccard_join, line_dedup, mixture, packing, quality,
                          substring_dedup, token_counts, token_store)
from riskmart.session import fresh_dir
from riskmart.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the words and test items that its benchmark passages cover."""
    found = decontaminate.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier document holds, too."""
    return substring_dedup.cut_repeats(read_table(spark, root, "documents"))


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its line counts and a digest of the lines that stay."""
    kept = line_dedup.drop_shared_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes from it."""
    mixed = mixture.sample_sources(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the size of its shingle set and the first document of its near-duplicate group."""
    return jaccard_join.near_duplicates(read_table(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its tokens under a sentencepiece vocabulary of 32,000 pieces."""
    return token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_path("piece_bpe_32k.model"))


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """The token ids of all documents written in the binary format; position and checksum of each document read from it."""
    path = fresh_dir(spark, "token-ids")
    token_store.write_tokens(read_table(spark, root, "documents"), path, tokenizer_path("word_bpe_49k.json"))
    return token_store.read_documents(spark, path)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document scored by a quality model that learnt from the labels that are not held out."""
    docs = read_table(spark, root, "documents")
    scored = quality.score(docs, quality.train(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", quality.is_held_out("doc_id").alias("held_out"), "score", "predicted")


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector with its links of the same label and the first vector of its near-duplicate group."""
    return cover_tree.near_duplicates(read_table(spark, root, "embeddings"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with their places in sequences of up to 1,024 tokens."""
    pieces = packing.cut_documents(read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return (pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids").join(packing.best_fit(pieces), "item")
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the groups and links of its tokens under two vocabularies."""
    aligned = alignment.align_tokens(read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    return alignment.score_links(aligned, alignment.pair_counts(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable vector with the nearest of eight centroids and how close the clusters are."""
    found = centroids.with_totals(*centroids.cluster_vectors(read_table(spark, root, "embeddings")))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
