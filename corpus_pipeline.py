"""Turns raw documents into token ids for training, in five stages.

Each stage works on all that its predecessor kept. Its result is written as
Parquet below the shared checkpoint folder and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.bpe import encode_documents
from vigil.llm.groups import saved
from vigil.llm.jobs import table, vocabulary_path
from vigil.llm.minhash import near_duplicates
from vigil.llm.mixing import mixed_documents
from vigil.llm.repeats import remove_repeats
from vigil.llm.samples import labelled_texts
from vigil.llm.toxicity import fit_toxicity

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.7 for toxicity; the model learns from all labelled ones."""
    model = fit_toxicity(labelled_texts(docs, table(spark, sf_dir, "labels"), "toxic"))
    return docs.where(model.score(F.col("text")) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group that shares 80 % of its five-word shingles."""
    # The place depends on how the files are split, so it is written once and read by all that follows.
    rows = saved(docs.withColumn("row", F.struct("doc_id", F.monotonically_increasing_id().alias("place"))), "placed-documents")
    kept = near_duplicates(rows, "row", shingle=5).where("kept").select("row")
    return rows.join(kept, "row", "left_semi").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 35 or more words that occur more than once."""
    others = [F.col(name) for name in docs.columns if name != "text"]
    cut = remove_repeats(docs.select(F.struct(*others).alias("row"), "text"), "row")
    return (cut.select("row.*", F.col("kept_text").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents taken as often as the target weights of their sources ask."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as packed 32-bit integers."""
    return encode_documents(docs, vocabulary_path()).select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
