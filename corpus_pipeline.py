"""From raw documents to packed training sequences, in five stages.

Each stage is a function of the session, the documents that the stage before it
left, and the folder with the other tables. Between stages the documents are
written as Parquet, so a lost executor costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.llm import packing, quality_network, quality_rules, queries, secret_scan, shingle_join
from shoplake.llm.storage import as_parquet
from shoplake.sources.tables import read_table


def keep_likely_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the trained network takes for junk."""
    network = queries.fit_document_quality(spark, sf_dir, docs)
    return quality_network.keep_likely_good(docs, network, queries.LEAST_QUALITY)


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that break a quality rule."""
    return quality_rules.keep_good_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return shingle_join.keep_one_of_each(docs, "doc_id")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces the secrets in each document by a mark; all documents stay."""
    return secret_scan.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives every piece of each document its place in a training sequence."""
    return packing.pack_texts(docs, "doc_id", queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality network", keep_likely_good),
    ("quality rules", keep_by_rules),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = as_parquet(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
