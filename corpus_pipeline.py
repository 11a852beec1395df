"""From raw documents to a training corpus in token ids.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame.
``run`` writes what a stage returns as Parquet under the shared
checkpoint folder, and the next stage reads it from there, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskmart.llm import decontaminate, jaccard_join, mixture, quality, token_store
from riskmart.llm.queries import tokenizer_path
from riskmart.llm.staging import written
from riskmart.session import fresh_dir
from riskmart.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects; it learns from the labelled ones."""
    return quality.keep_good(docs, quality.train(docs, read_table(spark, sf_dir, "labels")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return jaccard_join.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out and repeat documents so that the sources come to their target weights."""
    return mixture.mix(docs)


def store_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids and return the place and checksum of each document in the files."""
    path = fresh_dir(spark, "token-ids")
    token_store.write_tokens(docs, path, tokenizer_path("word_bpe_49k.json"))
    return token_store.read_documents(spark, path)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token ids", store_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus")
    return docs
