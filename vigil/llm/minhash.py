"""Near-duplicate documents by MinHash with tensored tables.

Two small collections of min-hash keys are computed per document, and every
pair of one key from each collection is one table key. ``tables`` squared
tables thus cost only ``2 * tables`` keys. Documents that meet under a table
key are candidates, and each link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.groups import connected, forest, saved
from vigil.llm.words import Runs, Words, batches, mix

SMALL_BUCKET = 50
BLOCK = 500


def _shingles(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For ranges of texts: the hashes of all shingles, and the bounds of each text in them."""
    for _, _, data, bounds in batches(texts):
        words = Words(data, bounds, lower=True)
        at, last = np.arange(len(words.codes)), words.last()
        first = np.repeat(words.first[:-1], np.diff(words.first))
        keep = (at + size <= last) | (at == first)
        codes = Runs(words.codes).hash(at[keep], np.minimum(at + size, last)[keep])
        yield codes, np.concatenate(([0], np.cumsum(keep)))[words.first]


def _long_lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(lengths))).astype(np.int32), pa.array(values.view(np.int64)))


def _sketches(size: int, tables: int, rows: int):
    seeds = np.random.default_rng(11).integers(1, 2**63, (2 * tables, rows, 2), dtype=np.uint64) | np.uint64(1)

    def sketch(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            counts, digests, keys = [], [], []
            for codes, bounds in _shingles(frame["text"], size):
                sets = [np.unique(codes[a:b]) for a, b in zip(bounds, bounds[1:])]
                counts += map(len, sets)
                digests += [int.from_bytes(blake2b(x.tobytes(), digest_size=8).digest(), "little", signed=True) for x in sets]
                full = np.flatnonzero(np.diff(bounds))
                own = np.zeros((len(sets), 2 * tables), np.uint64)
                for k in range(2 * tables if len(full) else 0):
                    for flip, odd in seeds[k]:
                        own[full, k] = mix(own[full, k] * odd + np.minimum.reduceat((codes ^ flip) * odd, bounds[full]))
                keys.append(own)
            flat = np.concatenate(keys).ravel() if keys else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [frame["id"], frame["row"], pa.array(counts, pa.int64()), pa.array(digests, pa.int64()),
                 _long_lists(flat, np.full(len(counts), 2 * tables))], ["id", "row", "n_shingles", "set", "keys"])

    return sketch


def _full_sets(size: int):
    def read(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            at = 0
            for codes, bounds in _shingles(frame["text"], size):
                sets = [np.unique(codes[a:b]) for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [frame["set"].slice(at, len(sets)), _long_lists(np.concatenate(sets), np.array([len(x) for x in sets]))],
                    ["set", "shingles"])
                at += len(sets)

    return read


def _compare_block(percent: int):
    """Links between the groups that documents of two blocks of one bucket belong to, thinned to a forest."""

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates("set")
        sizes = frame["shingles"].map(len).to_numpy()
        _, column, seen = np.unique(np.concatenate(frame["shingles"].to_numpy()), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(frame)), sizes)
        keep = seen[column] > 1
        row, column = row[keep], np.unique(column[keep], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        shared = np.zeros((len(frame), len(frame)), np.float32)
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            a, b = np.searchsorted(column, (low, low + 4096))
            block = np.zeros((len(frame), 4096), np.float32)
            block[row[a:b], column[a:b] - low] = 1
            shared += block @ block.T
        label = frame["label"].to_numpy()
        linked = (100 + percent) * shared.astype(np.int64) >= percent * (sizes[:, None] + sizes)
        a, b = np.nonzero(np.triu(linked & (label[:, None] != label), 1))
        a, b = forest(label[a].tolist(), label[b].tolist())
        return pd.DataFrame({"a": a, "b": b}, dtype="int64")

    return compare


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, percent: int = 80,
                    shingle: int = 4, tables: int = 12, rows: int = 3) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Words are lower-cased (A to Z only). A document's set holds its distinct
    runs of ``shingle`` words; a shorter document counts as one run. Returns
    one row per input row: the id, n_shingles, component_id (the smallest id
    that links reach, itself included) and kept (whether that is its own id).

    A pair at exactly 80 % meets in at least one table with probability
    0.9996, and more similar pairs more surely. Documents with equal sets are
    compared once. In a bucket of up to 50 sets all pairs are confirmed. In a
    larger one all are compared with its most central set. Those outside its
    group are then compared with all others in blocks inside tasks, so no
    bucket is collected whole and none is cut short.

    Null and empty texts have no shingles and link with nothing. Repeated rows
    fall into one group. A null id never becomes a component_id; a group
    without any other id has a null one. Other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    source = source.withColumn("row", F.xxhash64("id", "text"))
    kind = source.schema["id"].dataType.simpleString()
    sketch = saved(source.mapInArrow(_sketches(shingle, tables, rows),
                                     f"id {kind}, row long, n_shingles long, set long, keys array<long>"), "sketch")
    sets = sketch.where("n_shingles > 0").groupBy("set").agg(F.min("row").alias("row"), F.first("keys").alias("keys"))

    # Most keys occur once. Only keys that two sets share can make a table key that they share.
    single = sets.select("set", F.posexplode("keys").alias("slot", "half"))
    common = single.groupBy("slot", "half").agg(F.count("*").alias("weight")).where("weight > 1")
    halves = single.join(common, ["slot", "half"]).groupBy("set").agg(
        F.collect_list(F.when(F.col("slot") < tables, F.col("half"))).alias("left"),
        F.collect_list(F.when(F.col("slot") >= tables, F.col("half"))).alias("right"), F.sum("weight").alias("weight"))
    keyed = saved(halves.select("set", "weight", "right", F.explode("left").alias("x"))
                  .select("set", "weight", "x", F.explode("right").alias("y"))
                  .select("set", "weight", F.xxhash64("x", "y").alias("key")), "table-keys")
    buckets = keyed.groupBy("key").agg(F.count("*").alias("n"), F.max(F.struct("weight", "set"))["set"].alias("centre")).where("n > 1")
    members = saved(keyed.join(buckets, "key").select("key", "n", "centre", "set"), "buckets")

    small = members.where(F.col("n") <= SMALL_BUCKET)
    pairs = (small.select("key", F.col("set").alias("a")).join(small.select("key", F.col("set").alias("b")), "key").where("a < b").select("a", "b")
             .union(members.where((F.col("n") > SMALL_BUCKET) & (F.col("set") != F.col("centre")))
                    .select(F.least("set", "centre").alias("a"), F.greatest("set", "centre").alias("b"))).distinct())
    pairs = saved(pairs, "candidates")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).union(members.where(F.col("n") > SMALL_BUCKET).select("set")).distinct()
    texts = source.join(sets.join(wanted, "set").select("set", "row"), "row").dropDuplicates(["set"])
    full = saved(texts.select("set", "text").mapInArrow(_full_sets(shingle), "set long, shingles array<long>"), "shingles")
    side = lambda x: full.select(F.col("set").alias(x), F.col("shingles").alias(f"of_{x}"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    links = saved(pairs.join(side("a"), "a").join(side("b"), "b")
                  .where(both * (100 + percent) >= percent * (F.size("of_a") + F.size("of_b"))).select("a", "b"), "links")
    groups = connected(links)

    label = F.coalesce("label", "set")
    large = (members.where(F.col("n") > SMALL_BUCKET).join(groups.withColumnRenamed("item", "set"), "set", "left")
             .select("key", "centre", "set", label.alias("label")))
    # Members of the centre's group are linked already, so each block pair needs a block of others. Copies meet
    # in many buckets, so buckets whose centres are in one group are put together and each set counts once.
    core = large.where("set = centre").select("key", F.col("label").alias("core"))
    large = saved(large.join(core, "key").select(F.col("core").alias("key"), "set", "label", (F.col("label") != F.col("core")).alias("apart")).distinct(),
                  "large-buckets")
    split = (large.groupBy("key").agg(F.count_if("apart").alias("apart"), F.count_if(~F.col("apart")).alias("near")).where("apart > 0")
             .select("key", F.ceil(F.col("apart") / BLOCK).cast("int").alias("outer"), F.ceil(F.col("near") / BLOCK).cast("int").alias("inner")))
    spot = F.xxhash64("set")
    own = F.when(F.col("apart"), F.pmod(spot, "outer")).otherwise(F.col("outer") + F.pmod(spot, "inner")).cast("int")
    facing = F.when(F.col("apart"), F.col("outer") + F.col("inner")).otherwise(F.col("outer"))
    cells = (large.join(split, "key").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), facing - 1)))
             .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set", "label").join(full, "set"))
    more = saved(cells.groupBy("key", "i", "j").applyInPandas(_compare_block(percent), "a long, b long"), "more-links")
    if not more.isEmpty():
        merged = connected(more).select(F.col("item").alias("label"), F.col("label").alias("joined"))
        groups = (groups.union(large.select("set", "label")).distinct().join(merged, "label", "left")
                  .select("item", F.coalesce("joined", "label").alias("label")))

    found = sketch.join(groups.withColumnRenamed("item", "set"), "set", "left").select("id", "n_shingles", "set", label.alias("label"))
    least = found.where("n_shingles > 0").groupBy("label").agg(F.min("id").alias("least"))
    component = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("id"))
    return (found.join(least, "label", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.col("component_id").isNull())))
