"""Near-duplicate vectors by sorted passes over random projections.

In each pass the signs of a vector's products with a few random vectors are
joined into a sort key. Vectors are compared with their neighbours in the sorted
order, in windows of bounded size that hold every run of equal keys whole;
longer runs are compared in blocks. The number of passes grows with the table,
so that a pair is found equally surely at every size. Pairs of all passes are
joined into groups, and the links of a group are then counted exactly in blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.llm.groups import connected, saved

MISSED = 1e-4
BLOCK = 2048  # vectors compared at once


def hashing(n: int, least: float) -> tuple[int, int]:
    """Signs per sort key and number of passes for ``n`` vectors.

    Evenly spread vectors have runs of equal keys of a quarter of ``BLOCK`` at most. A pair at the
    cosine ``least`` never has equal keys with a probability of at most ``MISSED``.
    """
    same = 1 - math.acos(min(1.0, max(-1.0, least))) / math.pi
    # From a right angle on, more passes cost more than shorter runs save.
    signs = math.ceil(math.log2(max(1, 4 * n / BLOCK))) if same > 0.5 else 0
    met = same ** signs
    return signs, 1 if met == 1 else math.ceil(math.log(MISSED) / math.log1p(-met))


def _sort_keys(signs: int, passes: int):
    """For each vector its key in every pass, after the number of the pass."""
    @F.arrow_udf(T.ArrayType(T.LongType()))
    def keys(vectors: pa.Array) -> pa.Array:
        planes: dict[int, np.ndarray] = {}
        found = []
        for vector in vectors:
            x = np.array(vector.as_py(), float)
            if len(x) not in planes:
                planes[len(x)] = np.random.default_rng(len(x)).normal(size=(passes * signs, len(x)))
            bits = (planes[len(x)] @ (x / np.abs(x).max()) > 0).reshape(passes, signs)
            found.append((np.arange(passes) << signs) + bits @ (1 << np.arange(signs)))
        return pa.array(found, pa.list_(pa.int64()))

    return keys


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _compare(least: float):
    """Links that connect what the pairs of a frame connect: each vector with the first of its group."""

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        x, items = _unit(frame["embedding"]), frame["item"].to_numpy()
        linked = x @ x.T >= least
        np.fill_diagonal(linked, False)
        first, left = np.arange(len(x)), np.ones(len(x), bool)
        for start in np.flatnonzero(linked.any(axis=1)):
            reached = np.array([start]) if left[start] else np.zeros(0, int)
            while len(reached):
                left[reached], first[reached] = False, start
                reached = np.flatnonzero(linked[reached].any(axis=0) & left)
        joined = first != np.arange(len(x))
        return pd.DataFrame({"a": items[joined], "b": items[first[joined]]}, dtype="int64")

    return compare


def _count_links(least: float):
    def count(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in frame.groupby("label"):
            i, j = group["i"].iloc[0], group["j"].iloc[0]
            a, b = group[group["own"] == i], group[group["own"] == j]
            linked = _unit(a["embedding"]) @ _unit(b["embedding"]).T >= least
            linked &= a["item"].to_numpy()[:, None] != b["item"].to_numpy()
            found.append(pd.DataFrame({"item": a["item"], "links": linked @ b["copies"].to_numpy()}))
            if i != j:  # a block pair counts for both sides
                found.append(pd.DataFrame({"item": b["item"], "links": a["copies"].to_numpy() @ linked}))
        return pd.concat(found)

    return count


def near_vectors(vectors: DataFrame, *, least: float = 0.9) -> DataFrame:
    """Group vectors (vec_id, embedding) that are linked by a cosine of ``least`` or more.

    Returns one row per input row: vec_id, n_links (other rows linked
    directly), component_id (the smallest vec_id that links reach) and kept
    (whether that is its own). Equal vectors are compared once and count as
    linked. A vector that is null, zero or empty, or holds null or non-finite
    components, links with nothing, nor do vectors of different lengths.

    A pair at the cosine ``least`` is compared with a probability of 0.9999 at
    least, whatever the size of the table, and closer pairs more surely. Long runs
    of equal keys are first compared within blocks. Then all that lie outside the
    run's largest group are compared with the whole run.
    """
    sound = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select("vec_id", "embedding", F.when(sound, F.xxhash64("embedding")).alias("item"))
    items = rows.where("item is not null").groupBy("item").agg(
        F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("least"))
    items = saved(items.withColumn("length", F.size("embedding")), "distinct-vectors")

    signs, passes = hashing(items.count(), least)
    run = ["length", "key"]
    placed = saved(items.select("item", "length", F.explode(_sort_keys(signs, passes)("embedding")).alias("key")), "sort-keys")
    # A window holds the runs that start in one stretch of half a block of the sorted order, so it has a block of vectors at most.
    most = BLOCK // 2
    sizes = placed.groupBy(run).agg(F.count("*").alias("n"))
    places = Window.partitionBy("length", F.shiftright("key", signs)).orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.when(F.col("n") <= most, F.col("n"))).over(places), F.lit(0))
    runs = sizes.select(*run, "n", F.floor(start / most).alias("window"))
    full = runs.where(F.col("n") > most).select(*run, "n")
    short = (placed.join(runs.where(F.col("n") <= most), run)
             .select("length", F.shiftright("key", signs).alias("key"), F.lit(-1).alias("i"), F.col("window").alias("j"), "item"))
    spot = F.xxhash64("item", "key")
    long = placed.join(full, run).select(*run, F.pmod(spot, F.ceil(F.col("n") / BLOCK)).cast("int").alias("i"), F.lit(0).cast("long").alias("j"), "item")

    def compared(cells: DataFrame) -> DataFrame:
        return saved(cells.join(items.select("item", "embedding"), "item").groupBy(*run, "i", "j")
                     .applyInPandas(_compare(least), "a long, b long"), "near-vectors")

    links = compared(short.union(long))
    known = connected(links)

    # Members of a long run's largest group are linked already, so each further block pair needs a block of others.
    large = saved(placed.join(full, run).join(known, "item", "left").select(*run, "item", F.coalesce("label", "item").alias("label")), "long-runs")
    groups_in = large.groupBy(*run, "label").agg(F.count("*").alias("n"))
    split = (groups_in.groupBy(run).agg(F.max(F.struct("n", "label")).alias("core"), F.sum("n").alias("n")).where("n > core.n")
             .select(*run, F.col("core.label").alias("core"), F.ceil((F.col("n") - F.col("core.n")) * 2 / BLOCK).cast("int").alias("outer"),
                     F.ceil(F.col("core.n") * 2 / BLOCK).cast("int").alias("inner")))
    apart = F.col("label") != F.col("core")
    own = F.when(apart, F.pmod(spot, "outer")).otherwise(F.col("outer") + F.pmod(spot, "inner")).cast("int")
    facing = F.when(apart, F.col("outer") + F.col("inner")).otherwise(F.col("outer"))
    cells = (large.join(split, run).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), facing - 1))).where("own <> other")
             .select(*run, "item", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    more = compared(cells)
    if not more.isEmpty():
        known = connected(links.union(more))
    groups = saved(known.join(items.select("item", "embedding", "copies", "least"), "item"), "vector-groups")

    sizes = groups.groupBy("label").agg(F.count("*").alias("n"), F.min("least").alias("component_id"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    cells = (groups.join(sizes, "label").withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
             .withColumn("cell", F.when(F.col("blocks") == 1, F.pmod("label", F.lit(1024))).otherwise(F.xxhash64("label", "i", "j"))))
    counts = (cells.select("cell", "label", "i", "j", "own", "item", "copies", "embedding").groupBy("cell")
              .applyInPandas(_count_links(least), "item long, links long").groupBy("item").agg(F.sum("links").alias("links")))
    known = (items.select("item", "copies", "least").join(groups.select("item", "label"), "item", "left")
             .join(sizes.select("label", "component_id"), "label", "left").join(counts, "item", "left")
             .select("item", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "least").alias("component_id")))
    return (rows.select("vec_id", "item").join(known, "item", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
