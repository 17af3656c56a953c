"""Exact top-k search by inner product with MaxScore pruning.

Each component of a vector is a term. Vectors are dealt into shards, and a shard keeps one posting list
per term: the values of that term in all its vectors. For a query, a term's value adds at least its lowest
and at most its highest product within the shard. Vectors are scored in blocks, and after each block the
k-th best score so far is the threshold of the next. The terms with the smallest ranges are not essential as
long as a vector at the low end of all other terms can't reach the threshold with them: only the essential lists
are traversed for every vector, and the others are probed while a vector can still compete. Shard results are merged.

Queries and shards meet in blocks of bounded size. Scores are sums of whole numbers, so they are exact."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
QUERY_ROWS = 2_048
FIRST_BLOCK, PROBED_TERMS = 512, 8


def top_of_shard(query: np.ndarray, postings: np.ndarray, lowest: np.ndarray, highest: np.ndarray, ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The ``k`` best ids of a shard, their scores, ties to smaller ids, and how many postings were read.
    ``postings[t]`` holds term ``t`` of all vectors, in the order of ``ids``, which ascend."""
    ends = np.stack([query * lowest, query * highest])
    least, most = ends.min(0), ends.max(0)
    order = np.argsort(least - most, kind="stable")
    # What the terms from each place of the order on can add at most, and the score of a vector at the low end of those before.
    rest = np.append(np.cumsum(most[order][::-1])[::-1], 0)
    low_end = np.append(0, np.cumsum(least[order])) + rest
    best, scores, read = np.empty(0, np.int64), np.empty(0, postings.dtype), 0
    start, size = 0, FIRST_BLOCK
    while start < len(ids):
        alive = np.arange(start, min(start + size, len(ids)))
        threshold = scores[-1] if len(best) == k else None
        # The low end falls along the order, so the terms before the first place below the threshold are essential.
        at = len(order) if threshold is None else int(np.count_nonzero(low_end >= threshold))
        at = min(at, len(order))
        found = query[order[:at]] @ postings[order[:at], start:start + size]
        read += at * len(alive)
        while threshold is not None:
            competes = found + rest[at] >= threshold
            alive, found = alive[competes], found[competes]
            if at == len(order) or not len(alive):
                break
            terms = order[at:at + PROBED_TERMS]
            found = found + query[terms] @ postings[np.ix_(terms, alive)]
            read += len(terms) * len(alive)
            at += len(terms)
        best, scores = np.concatenate([best, alive]), np.concatenate([scores, found])
        top = np.lexsort((ids[best], -scores))[:k]
        best, scores = best[top], scores[top]
        start, size = start + size, 2 * size
    return ids[best], scores, read


def _search(k: int):
    def search(key: tuple, queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(queries) and len(vectors):
            vectors = vectors.sort_values("vec_id", kind="stable")
            ids, width = vectors["vec_id"].to_numpy(np.int64), vectors["vector"].str.len().to_numpy()
            # An id stored several times takes several of the best places, so as many more are looked up.
            places = (k + 1) * int(np.unique(ids, return_counts=True)[1].max())
            for size, asked in queries.groupby(queries["vector"].str.len()):
                same = width == size
                if not same.any():
                    continue
                matrix = np.stack(vectors["vector"][same].to_numpy()).astype(np.int64).T
                own = ids[same]
                wanted = np.stack(asked["vector"].to_numpy()).astype(np.int64)
                # Doubles hold these sums exactly below 2**53 and multiply faster; larger ones stay integers.
                if size and float(np.abs(matrix).max()) * float(np.abs(wanted).max()) * size < 2 ** 53:
                    matrix, wanted = matrix.astype(np.float64), wanted.astype(np.float64)
                matrix = np.ascontiguousarray(matrix)
                lowest, highest = matrix.min(1), matrix.max(1)
                for query_id, query in zip(asked["vec_id"].tolist(), wanted):
                    found, scores, _ = top_of_shard(query, matrix, lowest, highest, own, places)
                    rows += [(query_id, i, int(s)) for i, s in zip(found.tolist(), scores.tolist()) if i != query_id]
        found = pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).sort_values(["score", "vec_id"], ascending=[False, True])
        return found.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)
    return search


def whole_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id, vector`` with every component ``x`` as ``floor(scale * x)``; vectors that are null or hold
    a null, infinite or undefined component are left out."""
    parts = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & usable) \
        .select("vec_id", F.transform(parts, lambda x: F.floor(x * scale)).alias("vector"))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10, shard_rows: int = SHARD_ROWS,
          query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` highest inner products of each query with the other vectors: ``query_id, rank, vec_id,
    score``, ties to the smaller ``vec_id``.

    Both tables hold ``vec_id`` and ``vector``, an array of whole numbers; a query's own id is no
    candidate, and only vectors of its length are. Rows that repeat an id count as one vector, or as the best of
    several; no vectors give an empty result."""
    spark = vectors.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = max(tasks, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // query_rows))
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    dealt = lambda n, name: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(name)
    asked = queries.select("vec_id", "vector", dealt(blocks, "block"), every(shards, "shard"))
    held = vectors.select("vec_id", "vector", dealt(shards, "shard"), every(blocks, "block"))
    found = asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block")) \
        .applyInPandas(_search(k), "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
