"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOST_COPIES = 3
WEIGHTS = (5, 2, 1)
SIZE_STEPS = 16
BUCKETS = 256


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Target size of every source: (source, source_size) in, weight and target added.

    Sources in code point order, null last, get the weights in turn and share
    the total size by them. No target exceeds three times its source's size;
    what is over is shared again by weight among the others. In closed form:
    sources fill up in order of limit per weight, and the words per unit of
    weight left for the others rise until none of them is above its limit,
    then fall; the highest level is the final one. The table has one row per source.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    every = Window.partitionBy()
    full = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    after = full.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(after)
    return (sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * MOST_COPIES)
            .withColumn("level", level)
            .withColumn("level", F.max("level").over(every))
            .withColumn("target", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")))
            .select("source", "source_size", "weight", "target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", *,
                weights: tuple[int, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """Add ``mix``: size (words), source_size, target (words of its source in the mix) and copies of each document.

    Every document of a source has the same expected number of copies, at most
    three. Their running sum within the source starts at one random offset,
    and a document is taken once per whole number that the sum passes. The sum
    runs through documents by size, so that taken words stay near the target.
    It is put together from counts per block of similar size, hence no source
    is ordered in one task. The offset and order depend on seed and rows only.

    Null and empty texts have size 0. A null source is a source. Repeated rows
    count as documents of their own. All columns stay; one named mix is replaced.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    spot = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    rows = docs.withColumn("mix", F.struct(size.alias("size"), spot.alias("spot"), F.col(source_col).alias("source")))
    step = F.floor(F.log2(F.col("mix.size") + 1) * SIZE_STEPS).cast("int")
    block = F.struct(step.alias("step"), F.pmod(F.col("mix.spot"), F.lit(BUCKETS)).alias("bucket"))
    blocks = (rows.select("mix.source", block.alias("block"), "mix.size").groupBy("source", "block")
              .agg(F.count("*").alias("n"), F.sum("size").alias("size")))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("source", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    blocks = (blocks.alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
              .select(F.struct(F.col("b.source").alias("source"), "block").alias("mix_block"), F.struct("earlier", "source_size", "target").alias("mix_plan")))

    within = Window.partitionBy("mix_block").orderBy("mix.spot", "mix.size")
    rows = (rows.withColumn("mix_block", F.struct(F.col("mix.source").alias("source"), block.alias("block")))
            .withColumn("mix_row", F.row_number().over(within)))
    rate = F.when(F.col("mix_plan.source_size") > 0, F.col("mix_plan.target") / F.col("mix_plan.source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("mix.source")), F.lit(1 << 20)) / (1 << 20)
    place = F.col("mix_plan.earlier") + F.col("mix_row")
    copies = F.floor(offset + rate * place) - F.floor(offset + rate * (place - 1))
    return (rows.join(blocks, "mix_block")
            .withColumn("mix", F.struct("mix.size", "mix_plan.source_size", "mix_plan.target", copies.cast("int").alias("copies")))
            .drop("mix_block", "mix_row", "mix_plan"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns."""
    mixed = mix_sources(docs)
    return mixed.where("mix.copies > 0").withColumn("mix", F.explode(F.sequence(F.lit(1), F.col("mix.copies")))).select(*docs.columns)


def mix_report(docs: DataFrame) -> DataFrame:
    """How many words the mix takes of each document, beside the target of its source."""
    mixed = mix_sources(docs.select("doc_id", "source", "text"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
