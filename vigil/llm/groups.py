"""Connected groups of linked items, and tables kept between steps."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def forest(a: list, b: list) -> tuple[list, list]:
    """The fewest links that connect what the given links connect: each item with the root of its group."""
    root: dict = {}

    def find(x):
        while (up := root.setdefault(x, x)) != x:
            root[x] = x = root[up]
        return x

    for x, y in zip(a, b):
        x, y = find(x), find(y)
        if x != y:
            root[max(x, y)] = min(x, y)
    members = [x for x in root if find(x) != x]
    return members, [find(x) for x in members]


def _thin(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    a: list = []
    b: list = []
    for frame in frames:
        a, b = forest(a + frame["a"].tolist(), b + frame["b"].tolist())
    yield pd.DataFrame({"a": a, "b": b}, dtype="int64")


def connected(links: DataFrame) -> DataFrame:
    """Group the items that links (a, b: long) connect, directly or through others: (item, label).

    Every item that occurs in a link gets a row; items of one group share the
    label, which is one of them. Each round every item joins its lowest
    neighbour, and the links move along. That gathers a star at once, as thinned
    links have their lowest item in the middle. In every third round the lowest
    hash counts instead, so the number of rounds grows with the logarithm of
    the longest chain, however it is numbered. Links are thinned to a forest
    within each partition before they are shuffled, so no item is a hot key.
    """
    links = saved(links.mapInPandas(_thin, "a long, b long"), "links")
    labels = None
    turn = 0
    while not links.isEmpty():
        turn += 1
        rank = lambda x: F.struct((x if turn % 3 else F.xxhash64(F.lit(turn), x)).alias("rank"), x.alias("item"))
        ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x")).select("x.*")
        ups = saved(ends.groupBy(F.col("a").alias("item")).agg(F.min(rank(F.col("b"))).alias("low"))
                    .select("item", F.least("low", rank(F.col("item")))["item"].alias("up")), "ups")
        labels = saved(ups.select("item", F.col("up").alias("label")) if labels is None else
                       labels.join(ups.select(F.col("item").alias("label"), "up"), "label", "left")
                       .select("item", F.coalesce("up", "label").alias("label")), "labels")
        links = saved(links.join(ups.select(F.col("item").alias("a"), F.col("up").alias("x")), "a")
                      .join(ups.select(F.col("item").alias("b"), F.col("up").alias("y")), "b")
                      .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
                      .mapInPandas(_thin, "a long, b long"), "links")
    return labels if labels is not None else links.select(F.col("a").alias("item"), F.col("b").alias("label"))
