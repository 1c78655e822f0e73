"""Bounded training samples, chosen on hashes so that few texts are moved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.groups import saved


def distinct_texts(rows: DataFrame, most_rows: int) -> DataFrame:
    """At most ``most_rows`` rows (y, text), those with the lowest text hashes; copies with one label count once.

    Only hashes and labels are compared. The chosen texts are then read back.
    """
    rows = rows.select("y", F.coalesce("text", F.lit("")).alias("text")).withColumn("code", F.xxhash64("text"))
    chosen = saved(rows.select("code", "y").distinct().orderBy("code", "y").limit(most_rows), "chosen-texts")
    return rows.join(F.broadcast(chosen), ["code", "y"]).dropDuplicates(["code", "y"]).select("y", "text")


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, *, most_rows: int = 6000) -> DataFrame:
    """Texts with their label (text, ``label_col``) as a table of at most ``most_rows`` rows, for fitting a model.

    ``docs`` has doc_id and text, ``labels`` doc_id and the label; null labels
    are left out. Labels meet hashes of the texts, so the corpus isn't shuffled.
    """
    hashed = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("code"), "text")
    known = labels.where(F.col(label_col).isNotNull()).select("doc_id", label_col)
    chosen = (hashed.select("doc_id", "code").join(known, "doc_id").groupBy("code", label_col).agg(F.min("doc_id").alias("doc_id"))
              .orderBy("code", label_col).limit(most_rows))
    chosen = saved(chosen, "labelled-rows")
    return saved(hashed.join(F.broadcast(chosen), ["doc_id", "code"]).dropDuplicates(["code", label_col]).select("text", label_col), "labelled-texts")
