"""Ready-made corpus jobs: each reads the tables in a folder and returns one row per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.llm import (
    bpe,
    decontaminate,
    language,
    line_dedup,
    near_duplicates,
    passages,
    quality_model,
    quality_rules,
    top_k,
    toxicity,
)
from hookline.llm.samples import fold
from hookline.sources.tables import table_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(table_path(folder, "documents"))


def tokenizer_json(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Content of a tokenizer's file in ``folder`` (default: the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return bpe.round_trip(documents(spark, folder), tokenizer_json())


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of word pairs have a Jaccard similarity of 0.8 or more."""
    return near_duplicates.find_near_duplicates(documents(spark, folder), width=2, percent=80)


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats ten words or more of a benchmark item."""
    return decontaminate.find_contamination(
        documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark"))).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once lines repeated in three documents stay in one only."""
    return line_dedup.drop_repeated_lines(documents(spark, folder)).select(
        "doc_id", "line_dedup.n_lines", "line_dedup.n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document; hosts are its sources."""
    return quality_rules.apply_quality_rules(documents(spark, folder)).drop("text", "left_share")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words found more than once."""
    return passages.remove_repeated_passages(documents(spark, folder), width=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the lang of three quarters of them."""
    docs = documents(spark, folder)
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    found = language.identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of two thirds of them."""
    docs, labels = documents(spark, folder), spark.read.parquet(table_path(folder, "labels"))
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False))
    model = quality_model.fit_quality_model(docs, labels.where(~held_out))
    return quality_model.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs, labels = documents(spark, folder), spark.read.parquet(table_path(folder, "labels"))
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    index = toxicity.build_example_index(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, index).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def search_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors most like each twentieth one, by the inner product of their parts in 64ths."""
    vectors = spark.read.parquet(table_path(folder, "embeddings")).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector"))
    return top_k.find_top_k(vectors, vectors.where(F.col("id") % 20 == 0), 20)
