"""Exact search for the highest inner products by a three-phase uniform threshold.

Each half of the components ranks candidates by its own part of the score.
The best of these local lists, scored in full, give a cutoff that the final
results cannot fall below. A candidate that reaches the cutoff must reach half
of it in one of the halves, so only such entries are collected and resolved.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.groups import saved

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192
SCALE = 256


def _search(k: int):
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            rows = rows.sort_values("vec_id", kind="stable")
            ids = rows["vec_id"].to_numpy()
            a, b = np.stack(queries["vector"].to_numpy()), np.stack(rows["vector"].to_numpy())
            if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
                a, b = a.astype(float), b.astype(float)  # whole numbers of this size are exact, and faster
            half = a.shape[1] // 2
            left, right = a[:, :half] @ b[:, :half].T, a[:, half:] @ b[:, half:].T
            for row, (query, cutoff) in enumerate(zip(queries["vec_id"], queries["cutoff"])):
                other = ids != query
                if np.isnan(cutoff):
                    near = np.zeros(len(ids), bool)
                    for part in (left[row], right[row]):
                        own = np.flatnonzero(other)
                        near[own[np.argpartition(-part[own], k - 1)[:k]] if len(own) > k else own] = True
                else:
                    near = other & ((left[row] >= cutoff / 2) | (right[row] >= cutoff / 2))
                at = np.flatnonzero(near)
                score = left[row][at] + right[row][at]
                best = np.argsort(-score, kind="stable")[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[at[best]], "score": score[best].astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return search


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the highest integer inner product for each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; components are scaled by 256 and
    rounded down. Every row but the query's own is a candidate, and ties go to
    the smaller vec_id. Vectors that are null or empty, or hold null or
    non-finite components, take no part; vectors of different lengths are not
    compared. Queries meet candidates in blocks of fixed size.
    """
    whole = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = saved(vectors.where(sound & (F.size("embedding") > 0)).select("vec_id", whole.alias("vector"), F.size("embedding").alias("length"), is_query.alias("asks")), "vectors")
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    down, across = total // CANDIDATE_BLOCK + 1, asking // QUERY_BLOCK + 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select("vec_id", "vector", "length", block(down).alias("i"), every(across).alias("j"))
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def best(queries: DataFrame) -> DataFrame:
        queries = queries.select("vec_id", "vector", "length", "cutoff", every(down).alias("i"), block(across).alias("j"))
        queries = queries.toDF(*queries.columns)  # columns of its own, apart from the candidates'
        keys = ["length", "i", "j"]
        lists = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(_search(k), "query_id long, vec_id long, score long")
        return lists.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)

    asks = rows.where("asks")
    cutoffs = (best(asks.withColumn("cutoff", F.lit(None).cast("double"))).where(F.col("rank") == k)
               .select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("cutoff")))
    return best(asks.join(saved(cutoffs, "cutoffs"), "vec_id", "left")).select("query_id", "rank", "vec_id", "score")
