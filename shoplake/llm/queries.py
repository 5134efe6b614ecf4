"""Ready-made runs of the operators over a folder with the tables ``documents``,
``labels``, ``pages`` and ``embeddings``. Each reads its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import byte_bpe, centroid_clusters, frequent_keys, language_model, packing, page_text, personal_data, quality_network, quality_rules, secret_scan, shingle_join, spans, vector_search
from shoplake.sources.tables import read_table

#: The probability of good quality from which on a text counts as good.
LEAST_QUALITY = 0.3


def tokenizer_file(name: str) -> str:
    """A file of the folder that holds the tokenizers' vocabularies."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def key_remainder(key: str, divisor: int) -> Column:
    """A remainder that splits rows evenly by their key, written as text; null keys get 1."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % divisor, F.lit(1))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in each document, with a digest of the strict spans."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"), ["doc_id"])
    counts = [spans.strict_count(F.col("spans"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS[:4]]
    return found.select("doc_id", *counts, spans.strict_digest(F.col("spans")).alias("base_sha256"), spans.joined(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in each document, with a digest of the strict spans."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"), ["doc_id"])
    counts = [spans.strict_count(F.col("spans"), kind).alias(f"n_{kind}") for kind in secret_scan.KINDS[:3]]
    return found.select("doc_id", *counts, spans.strict_digest(F.col("spans")).alias("base_sha256"), spans.joined(F.col("spans")).alias("spans"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it passes the quality rules."""
    return quality_rules.judge_texts(read_table(spark, folder, "documents"), ["doc_id"])


def fit_document_quality(spark: SparkSession, folder: str, documents: DataFrame) -> quality_network.Network:
    """Train on the labelled ``documents`` that aren't held out for measuring accuracy."""
    labels = read_table(spark, folder, "labels").where(key_remainder("doc_id", 5) != 0)
    return quality_network.fit_quality(documents, labels, "doc_id", "quality")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality; one key in five is held out of training."""
    documents = read_table(spark, folder, "documents")
    scored = quality_network.score_texts(documents, ["doc_id"], fit_document_quality(spark, folder, documents))
    return scored.select(
        "doc_id", (key_remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document piece in training sequences of 2048 tokens."""
    packed = packing.pack_texts(read_table(spark, folder, "documents"), "doc_id", tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, named by its smallest document."""
    grouped = shingle_join.group_near_copies(read_table(spark, folder, "documents"), ["doc_id"])
    first = grouped.where("near_copies is not null").groupBy("near_copies").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    named = frequent_keys.with_values(grouped, first, "near_copies", "n")
    return named.select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return vector_search.nearest(read_table(spark, folder, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 50 == 0, 5)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = page_text.extract_main_text(read_table(spark, folder, "pages"), ["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is by a language model; one key in seven is held out of training."""
    held_out = key_remainder("doc_id", 7) == 2
    documents = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    return language_model.score_texts(documents, ["doc_id", "held_out"], ~F.col("held_out"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of what they decode to."""
    return byte_bpe.round_trip_digests(read_table(spark, folder, "documents"), ["doc_id"], tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each vector, its squared distance to the centroid, and sums of those distances."""
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    found = centroid_clusters.cluster_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding", order)
    digest = F.sha2(F.array_join("centroid", ",").cast("binary"), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
