"""Exact nearest vectors by inner product, with whole blocks ruled out by their maxima.

A block is a run of stored vectors with the largest and least value of each of
its components. From these follows the highest score that a query can reach in
the block. Each query visits the blocks in the order of these bounds and scores
their vectors, until the bounds fall below its k-th best score.

The vectors are dealt to lanes of bounded size. Every query visits every lane
and keeps its best rows of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.tables import with_row_key
from tallyspark.llm.vectors import matrix, whole_vectors

BLOCK = 64
#: Vectors of one lane, which a task holds in memory.
LANE = 1 << 17
#: Queries scored at once.
AT_ONCE = 512
NONE = np.iinfo(np.int64).min


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two whole-number matrices, exactly."""
    largest = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < 1 << 53:  # doubles hold these, and multiply faster
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return left @ right.T


class BlockIndex:
    """Blocks of vectors, given in stored order with the key and id of each."""

    def __init__(self, keys: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        self.keys, self.ids, self.vectors = keys, ids, vectors
        starts = np.arange(0, len(vectors), BLOCK)
        self.highest = np.maximum.reduceat(vectors, starts)
        self.lowest = np.minimum.reduceat(vectors, starts)
        self.scored = 0  # pairs of a query and a vector

    def best(self, keys: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Per query the ``k`` highest scores and their ids, from the highest; ``NONE`` fills up.

        Of equal scores the smaller id counts. The row with the query's own key is left out.
        """
        scores, ids = np.full((len(queries), k), NONE), np.zeros((len(queries), k), np.int64)
        bounds = products(np.maximum(queries, 0), self.highest) + products(np.minimum(queries, 0), self.lowest)
        order = np.argsort(-bounds, axis=1, kind="stable")
        bounds = np.take_along_axis(bounds, order, axis=1)
        start, step, asking = 0, 1, np.arange(len(queries))
        while start < bounds.shape[1] and len(asking):
            # The next blocks of every query, more each time, dealt with block by block.
            row, place = np.nonzero(bounds[asking, start : start + step] >= scores[asking, -1:])
            query, block = asking[row], order[asking[row], start + place]
            by_block = np.argsort(block, kind="stable")
            query, block = query[by_block], block[by_block]
            for own in np.split(query, np.flatnonzero(np.diff(block)) + 1) if len(query) else []:
                self._score(block[0], own, keys, queries, scores, ids)
                block = block[len(own) :]
            start += step
            step *= 2
            asking = asking[bounds[asking, start] >= scores[asking, -1]] if start < bounds.shape[1] else asking[:0]
        return scores, ids

    def _score(self, block: int, own: np.ndarray, keys: np.ndarray, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Put the vectors of one block before the queries ``own``."""
        held = slice(block * BLOCK, (block + 1) * BLOCK)
        found = products(queries[own], self.vectors[held])
        self.scored += found.size
        found[keys[own][:, None] == self.keys[held]] = NONE
        better = (found >= np.maximum(scores[own, -1:], NONE + 1)).any(axis=1)
        own, found = own[better], found[better]
        all_scores = np.hstack([scores[own], found])
        all_ids = np.hstack([ids[own], np.broadcast_to(self.ids[held], found.shape)])
        top = np.lexsort((~all_ids, all_scores), axis=1)[:, : -scores.shape[1] - 1 : -1]
        scores[own], ids[own] = np.take_along_axis(all_scores, top, axis=1), np.take_along_axis(all_ids, top, axis=1)


def _lane_search(k: int, width: int):
    """Search one lane: first come its vectors, then the queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, index = [], None
        for batch in batches:
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            keys, ids = batch.column("key").to_numpy(), batch.column("vec_id").to_numpy()
            vectors = matrix(batch.column("vector"), width)
            if not asks.all():
                held.append((keys[~asks], ids[~asks], vectors[~asks]))
            if not asks.any():
                continue
            if index is None:
                if not held:
                    return
                index = BlockIndex(*map(np.concatenate, zip(*held)))
            keys, ids, vectors = keys[asks], ids[asks], vectors[asks]
            for start in range(0, len(keys), AT_ONCE):
                some = slice(start, start + AT_ONCE)
                scores, found = index.best(keys[some], vectors[some], k)
                row, place = np.nonzero(scores != NONE)
                yield pa.RecordBatch.from_pydict({
                    "query": keys[some][row], "query_id": ids[some][row], "vec_id": found[row, place], "score": scores[row, place],
                })

    return search


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors of highest inner product for every row where ``is_query`` holds.

    Components count as floor(256 * x), so scores are exact whole numbers. Each
    query is compared with every row but itself; of equal scores the smaller
    vec_id comes first; a shorter vector counts as filled up with zeros. Rows
    without a usable vector (see ``whole_vectors``) take no part. Repeated rows
    and ids are rows like others, so they find each other. No rows give no rows.

    Returns query_id, rank (from 1), vec_id and score.
    """
    rows = whole_vectors(embeddings.select("vec_id", "embedding", is_query.alias("asks"))).select(F.col("vec_id").cast("long").alias("vec_id"), "vector", "asks")
    vectors, key = with_row_key(rows)
    count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    lanes = max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-count // LANE))
    block = F.floor(F.col(key) / BLOCK)  # rows of one block stay together
    stored = vectors.select(F.pmod(F.xxhash64(block), F.lit(lanes)).cast("int").alias("lane"), F.lit(False).alias("asks"), F.col(key).alias("key"), "vec_id", "vector")
    asking = vectors.where("asks").select(
        F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"), F.lit(True).alias("asks"), F.col(key).alias("key"), "vec_id", "vector"
    )
    dealt = stored.unionByName(asking).repartitionById(lanes, F.col("lane")).sortWithinPartitions("asks", "key")
    found = dealt.mapInArrow(_lane_search(k, width or 0), "query long, query_id long, vec_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
