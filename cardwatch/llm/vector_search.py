"""Exact search for the vectors with the highest inner product, by descending impact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BLOCK_NUMBERS = 1 << 22
_LEAST_ROWS = 4_096
_SCORES = 1 << 22
_PAIRS = 1 << 17


def quantised(vectors: DataFrame, levels: int = 64) -> DataFrame:
    """(vec_id, vector): each component x as floor(levels * x).

    Rows with a null id or vector, or with null or non-finite components, are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * levels)).alias("vector")
    )


def top_matches(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """Each query's ``k`` vectors of highest inner product: query_id, rank, vec_id, score.

    Both tables hold (vec_id, vector) with whole-number components. Ties go to the smaller vec_id,
    a query never finds its own id, and a query with fewer partners gets them all. Of rows that
    share an id, the one with the smallest vector counts. Shorter vectors are filled with zeros.

    Vectors are dealt into index blocks, each of which is moved once and indexed in one task. Only
    the queries are copied: they stream past every block, and the blocks' best rows meet in one
    ranking per query. A block holds some four million components, so a task's memory does not
    grow with either table."""
    queries, vectors = _one_per_id(queries), _one_per_id(vectors)
    size = vectors.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width")).first()
    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-size.rows * size.width // _BLOCK_NUMBERS), min(tasks, size.rows // _LEAST_ROWS))
    every = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))
    dealt = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.lit(False).alias("asks"), "vec_id", "vector")
    asked = queries.select(F.explode(every).alias("block"), F.lit(True).alias("asks"), "vec_id", "vector")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, parts, index = None, [], None
        for frame in frames:
            for (block, asks), rows in frame.groupby(["block", "asks"]):
                if block != current:
                    current, parts, index = block, [], None
                if not asks:
                    parts.append((rows["vec_id"].to_numpy(), _matrix(rows["vector"], size.width)))
                    continue
                if parts:
                    index, parts = ImpactIndex(*map(np.concatenate, zip(*parts))), []
                if index:
                    found = index.search(rows["vec_id"].to_numpy(), _matrix(rows["vector"], size.width), k)
                    yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    # Within a task a block's vectors come first, then all queries.
    best = (
        dealt.unionByName(asked).repartitionById(blocks, F.col("block").cast("int")).sortWithinPartitions("block", "asks")
        .mapInPandas(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _one_per_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` numbers; what a query has beyond that meets only zeros."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector[:width]
    return out


class ImpactIndex:
    """Vectors as posting segments, each holding one power of two of one term's impacts.

    Terms are the components read upwards from their smallest value, for positive query weights,
    and downwards from their largest, for negative ones. All impacts and weights are then at least
    0, so partial scores only grow."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.low, self.high = vectors.min(axis=0), vectors.max(axis=0)
        impacts = np.hstack([vectors - self.low, self.high - vectors])
        self.segments = [
            (1 << bit, ((impacts >> bit) & 1).astype(np.uint8).T)
            for bit in reversed(range(int(impacts.max(initial=0)).bit_length()))
        ]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Rows of (query_id, vec_id, score), the ``k`` best of each query, exactly."""
        step = max(1, _SCORES // len(self.ids))
        found = [self._search(query_ids[i:i + step], queries[i:i + step], k) for i in range(0, len(query_ids), step)]
        return np.concatenate(found)

    def _search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Segments are added by descending impact. After each, what is left can add at most
        (impact - 1) times the query's weights, so a vector that far below the k-th best partial
        score is out. A query stops once few vectors are left in; those are scored in full. A query
        that never stops early, such as one of zeros, ends with partial scores that rank exactly."""
        weights = np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0)])
        most = weights.sum(axis=1)
        weights = weights.astype(np.float32 if most.max() < 1 << 24 else np.float64)  # sums stay exact
        place = max(0, len(self.ids) - k - 1)  # one more than k, as a query's own id may be among them
        searching, partial = np.arange(len(queries)), np.zeros((len(queries), len(self.ids)))
        found = []

        def settle(left: np.ndarray, enough: int) -> np.ndarray:
            """Score the possible members of queries that have at most ``enough``; mark the other queries."""
            possible = partial >= (np.partition(partial, place, axis=1)[:, place] - left)[:, None]
            few = possible.sum(axis=1) <= enough
            rows, cols = np.nonzero(possible[few])
            found.append(self._best(query_ids, queries, searching[few][rows], cols, k))
            return ~few

        for impact, postings in self.segments:
            partial += impact * (weights[searching] @ postings.astype(weights.dtype))
            left = (impact - 1) * most[searching]
            if (left < np.ptp(partial, axis=1)).any():
                more = settle(left, 16 * k)
                searching, partial = searching[more], partial[more]
                if not len(searching):
                    break
        if len(searching):
            settle(np.zeros(len(searching)), len(self.ids))
        return np.concatenate(found)

    def _best(self, query_ids: np.ndarray, queries: np.ndarray, rows: np.ndarray, cols: np.ndarray, k: int) -> np.ndarray:
        """The ``k`` best of the given pairs of a query and a vector, by their full scores."""
        other = query_ids[rows] != self.ids[cols]
        rows, cols = rows[other], cols[other]
        scores = np.concatenate([
            np.einsum("ij,ij->i", queries[rows[i:i + _PAIRS]], self.vectors[cols[i:i + _PAIRS]])
            for i in range(0, len(rows) + 1, _PAIRS)
        ])
        order = np.lexsort((self.ids[cols], -scores, rows))
        rows, cols, scores = rows[order], cols[order], scores[order]
        best = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        return np.column_stack([query_ids[rows[best]], self.ids[cols[best]], scores[best]])
