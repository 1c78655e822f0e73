"""Corpus jobs over whole tables: each takes (spark, data_dir) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import bpe, codes, licenses, middle, minhash, mixing, pages, quality, repeats, topk, toxicity, vectors

VOCABULARY = "word_bpe_49k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return minhash.near_duplicates(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 or more words that occur elsewhere."""
    return repeats.repeat_digest(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes of each document, beside its source's target."""
    return mixing.mix_report(table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded."""
    return bpe.token_digests(table(spark, data_dir, "documents"), vocabulary_path())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, a third of the labels held out."""
    return toxicity.held_out_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document, a third of the ratings held out."""
    return quality.held_out_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return vectors.near_vectors(table(spark, data_dir, "embeddings"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    return topk.top_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences that documents consist of or state in a line."""
    return licenses.find_licenses(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_pages(table(spark, data_dir, "pages"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings compressed to sixteen bytes each, with what that loses."""
    return codes.code_report(table(spark, data_dir, "embeddings"))


def fill_in_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents rearranged for fill-in-the-middle training and restored again."""
    return middle.middle_digests(table(spark, data_dir, "documents"))
