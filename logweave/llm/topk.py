"""Exact top-k search by inner product, skipping what cannot reach the results.

Each component of a vector is a term, and a shard keeps the largest and smallest value of each.
Terms that together cannot lift a vector to the k-th best score so far are not essential: only
the others are traversed for all vectors, and the rest are looked up for those still in the
race, largest bound first, leaving out vectors as they fall behind.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logweave.llm import vectors as vec

ROWS_PER_SHARD = 16_384
FIRST = 256  # vectors scored in full to set the first threshold


def quantize(x: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of each component, in double precision."""
    return np.floor(x.astype(np.float64) * scale).astype(np.int64)


class Shard:
    """Integer vectors by term: ``postings[t]`` holds term t's value in each vector."""

    def __init__(self, x: np.ndarray):
        self.postings = np.ascontiguousarray(x.T)
        self.low, self.high = x.min(axis=0), x.max(axis=0)

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all vectors that reach the k-th highest score, ties included."""
        postings, n = self.postings, self.postings.shape[1]
        # What a term adds is counted from the least that it can add, so bounds are never negative.
        least = np.minimum(query * self.low, query * self.high)
        bound = np.maximum(query * self.low, query * self.high) - least
        order = np.argsort(-bound, kind="stable")
        after = np.append(np.cumsum(bound[order][::-1])[::-1], 0)  # what terms from each place on can still add
        base = int(least.sum())
        head = query @ postings[:, :FIRST] - base
        bar = np.partition(head, -k)[-k] if len(head) >= k else 0
        essential = min(int(np.searchsorted(-after, -bar, side="right")), len(order))  # all, if the bar is 0
        terms = order[:essential]
        score = query[terms] @ postings[terms] - int(least[terms].sum())
        left = np.flatnonzero(score + after[essential] >= bar)
        score = score[left]
        for place in range(essential, len(order)):
            if len(score) > k:
                bar = max(bar, np.partition(score, -k)[-k])
                going = score + after[place] >= bar
                left, score = left[going], score[going]
            term = order[place]
            score = score + query[term] * postings[term, left] - least[term]
        if len(score) > k:
            going = score >= np.partition(score, -k)[-k]
            left, score = left[going], score[going]
        return left, score + base


def top_scores(rows: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024,
               rows_per_shard: int = ROWS_PER_SHARD) -> DataFrame:
    """The k highest scores of each query: (query_id, rank, vec_id, score), exact.

    ``rows`` has ``vec_id`` and ``embedding``, ``queries`` some of its rows; a query is no
    candidate of its own. The score is the inner product of the vectors with each component
    turned into floor(``scale`` * x); it must fit into 63 bits. Ties go to the smaller vec_id.
    Vectors that are null or hold a null or non-finite component take no part.
    """
    def search(index: pa.Table, questions: pa.Table) -> pa.Table:
        index = index.sort_by("vec_id")
        ids, shard = index["vec_id"].to_numpy(), Shard(quantize(vec.matrix(index["vector"], np.float64), scale))
        asked, found = questions["query_id"].to_numpy(), []
        for own, q in zip(asked.tolist(), quantize(vec.matrix(questions["vector"], np.float64), scale)):
            at, score = shard.search(q, k + 1)  # one more, as the query may find itself
            keep = np.lexsort((ids[at], -score))[:k + 1]
            at, score = at[keep], score[keep]
            other = ids[at] != own
            found.append((np.full(other.sum(), own), ids[at][other], score[other]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    dealt, shards = vec.deal(vec.usable(rows, allow_zero=True), k, rows_per_shard)
    asked = vec.usable(queries, allow_zero=True).withColumnRenamed("vec_id", "query_id")
    return vec.best(vec.meet(dealt, asked, shards, search, "long"), k)
