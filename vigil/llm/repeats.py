"""Removal of passages that occur more than once in a corpus, by seed and extend.

Every window of ``length`` words has one seed: the run of ``SEED`` words with
the lowest hash in it (winnowing). Equal windows have equal seeds at equal
places, so only occurrences of one seed need comparing. A seed occurrence is
first extended over all the windows it stands for. Where the whole extension
occurs again, all of it repeats; where it does not, as at the ends of a shared
passage, the windows are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.groups import saved
from vigil.llm.words import Runs, Words, batches

SEED = 8


def _seeds(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the seed, first window and last window of every seed occurrence."""
    n = len(words.codes)
    starts = np.arange(n)[np.arange(n) + length <= words.last()]
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    best = Runs(words.codes).hash(np.arange(n - SEED + 1), np.arange(SEED, n + 1))
    place = np.arange(len(best))
    span, reach = length - SEED + 1, 1
    codes = best
    while reach < span:  # the lowest hash, leftmost if equal, of ever more seeds
        step = min(reach, span - reach)
        left = best[:-step] <= best[step:]
        best, place = np.where(left, best[:-step], best[step:]), np.where(left, place[:-step], place[step:])
        reach += step
    place = place[starts]
    new = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1))))
    return codes[place[new]], starts[new], starts[np.concatenate((new[1:], [len(starts)])) - 1]


def _occurrences(length: int):
    def find(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            rows = frame["row"].to_numpy()
            for at, end, data, bounds in batches(frame["text"]):
                words = Words(data, bounds)
                seed, low, high = _seeds(words, length)
                doc = np.searchsorted(words.first, low, "right") - 1
                span = Runs(words.codes).hash(low, high + length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seed.view(np.int64)), pa.array(span.view(np.int64)), pa.array(rows[at:end][doc]),
                     pa.array((low - words.first[doc]).astype(np.int32)), pa.array((high - low + 1).astype(np.int32))],
                    ["seed", "span", "row", "low", "windows"])

    return find


def _spread(ranges: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, begin and length of every range in a column of range lists."""
    flat = ranges.flatten()
    row = np.repeat(np.arange(len(ranges)), ranges.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return row, flat.field(0).to_numpy(), flat.field(1).to_numpy()


def _each_window(length: int):
    def find(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            rows = frame["row"].to_numpy()
            for at, end, data, bounds in batches(frame["text"]):
                words = Words(data, bounds)
                doc, low, count = _spread(frame["ranges"].slice(at, end - at))
                place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
                doc = np.repeat(doc, count)
                begin = place + words.first[doc]
                code = Runs(words.codes).hash(begin, begin + length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[at:end][doc]), pa.array(place.astype(np.int32)), pa.array(code.view(np.int64))], ["row", "low", "code"])

    return find


def _cut(length: int):
    def cut(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            total, gone, kept = [], [], []
            for at, end, data, bounds in batches(frame["text"]):
                words = Words(data, bounds)
                doc, low, count = _spread(frame["ranges"].slice(at, end - at))
                depth = np.zeros(len(words.codes) + 1, np.int32)
                np.add.at(depth, low + words.first[doc], 1)
                np.add.at(depth, low + words.first[doc] + count + length - 1, -1)
                drop = np.cumsum(depth[:-1]) > 0
                total += np.diff(words.first).tolist()
                gone += np.diff(np.concatenate(([0], np.cumsum(drop)))[words.first]).tolist()
                # A dropped word goes with the white space after it, up to the next word or the end of its text.
                after = np.minimum(np.append(words.begin[1:], len(data)), np.repeat(bounds[1:], np.diff(words.first)))
                edge = np.zeros(len(data) + 1, np.int8)
                edge[words.begin[drop]] += 1
                np.subtract.at(edge, after[drop], 1)
                stay = np.cumsum(edge[:-1], dtype=np.int8) == 0
                offsets = np.concatenate(([0], np.cumsum(stay)))[bounds]
                kept.append(pa.LargeStringArray.from_buffers(end - at, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[stay])))
            texts = pa.chunked_array(kept, pa.large_string()).combine_chunks().cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [frame["row"], pa.array(total, pa.int64()), pa.array(gone, pa.int64()), texts], ["row", "n_words", "n_removed", "kept_text"])

    return cut


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, length: int = 35) -> DataFrame:
    """Cut out every passage of ``length`` or more words that also starts anywhere else.

    A word goes if it lies in a run of ``length`` words that occurs at two or
    more places of the corpus, the same document included. Runs are judged on
    the input, so every copy goes. Returns one row per input row: the id,
    n_words, n_removed and kept_text, which keeps its white space.

    Null and empty texts have no words and an empty kept_text. Texts shorter
    than ``length`` words stay whole. Repeated rows are copies of each other.
    Other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("row", F.xxhash64("id", "text"))
    texts = source.select("row", "text")
    seeds = texts.mapInArrow(_occurrences(length), "seed long, span long, row long, low int, windows int")
    again = seeds.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed")
    seeds = saved(seeds.join(again, "seed"), "seeds")

    spans = seeds.groupBy("seed", "span").agg(F.count("*").alias("n"), F.min(F.struct("row", "low")).alias("first"))
    kinds = spans.groupBy("seed").agg(F.count("*").alias("kinds"))
    seeds = seeds.join(spans.join(kinds, "seed").where("n > 1 or kinds > 1"), ["seed", "span"])
    seeds = saved(seeds.select("row", "low", "windows", (F.col("n") > 1).alias("whole"),
                               ((F.col("kinds") > 1) & ((F.col("n") == 1) | (F.struct("row", "low") == F.col("first")))).alias("compare")), "extended")
    ranges = F.collect_list(F.struct("low", "windows")).alias("ranges")
    unclear = seeds.where("compare").groupBy("row").agg(ranges)
    windows = saved(texts.dropDuplicates(["row"]).join(unclear, "row").select("row", "text", "ranges")
                    .mapInArrow(_each_window(length), "row long, low int, code long"), "windows")
    twice = windows.groupBy("code").agg(F.count("*").alias("n")).where("n > 1").select("code")
    found = seeds.where("whole").select("row", "low", "windows").union(windows.join(twice, "code").select("row", "low", F.lit(1)))
    kept = (source.join(found.groupBy("row").agg(ranges), "row", "left").select(F.struct("id").alias("row"), "text", "ranges")
            .mapInArrow(_cut(length), f"row struct<id:{source.schema['id'].dataType.simpleString()}>, n_words long, n_removed long, kept_text string"))
    return kept.select(F.col("row.id").alias(id_col), "n_words", "n_removed", "kept_text")


def repeat_digest(docs: DataFrame) -> DataFrame:
    """What repeats removal keeps of each document: word counts and the SHA-256 of the kept words joined by one space."""
    kept = F.trim(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
