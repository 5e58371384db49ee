"""Approximate nearest neighbours by cosine, with a navigable small-world graph for each shard.

Each vector is linked to some near and diverse others. A search starts at the top of a few
thinned-out levels, goes to the nearest vector there, and widens on the lowest level. A graph
is stored as flat arrays of neighbours; every query searches every shard and the results merge.
"""

from __future__ import annotations

from heapq import heappop, heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm import vectors as vec
from logweave.session import job_dir

ROWS_PER_SHARD = 8192
INDEX = "shard struct<length:int,part:long>, ids binary, vectors binary, levels binary, links binary"


class Graph:
    """A graph over unit vectors. ``links[level]`` has a row of neighbours for each vector, -1 where free."""

    def __init__(self, unit: np.ndarray, links: list[np.ndarray] | None = None, entry: int = 0,
                 degree: int = 16, width: int = 64, seed: int = 3):
        self.unit, self.degree, self.width = unit, degree, width
        self.seen = np.zeros(len(unit), np.int64)  # number of the last search that met each vector
        self.searches = 0
        self.entry = entry
        if links is not None:
            self.links = links
            return
        draw = np.random.default_rng(seed).random(len(unit))
        tops = np.minimum((-np.log(1 - draw) / np.log(degree)).astype(int), 4)
        self.links = [np.full((len(unit), degree * (1 if level else 2)), -1, np.int32)
                      for level in range(int(tops.max(initial=0)) + 1)]
        top = int(tops[0]) if len(unit) else 0
        for i in range(1, len(unit)):
            self.insert(i, int(tops[i]), top)
            if tops[i] > top:
                top, self.entry = int(tops[i]), i

    def near(self, query: np.ndarray, start: list[int], width: int, level: int) -> list[tuple[float, int]]:
        """Up to ``width`` vectors found closest to the query on a level, closest first."""
        self.searches += 1
        seen, links, unit, mark = self.seen, self.links[level], self.unit, self.searches
        seen[start] = mark
        found = sorted((float(unit[i] @ query), i) for i in start)
        open_ = [(-s, i) for s, i in reversed(found)]
        while open_:
            s, i = heappop(open_)
            if len(found) >= width and -s < found[0][0]:
                break
            others = links[i]
            others = others[others >= 0]
            others = others[seen[others] != mark]
            if not len(others):
                continue
            seen[others] = mark
            for s, j in zip((unit[others] @ query).tolist(), others.tolist()):
                if len(found) < width:
                    heappush(found, (s, j))
                elif s > found[0][0]:
                    heappushpop(found, (s, j))
                else:
                    continue
                heappush(open_, (-s, j))
        return sorted(found, reverse=True)

    def diverse(self, i: int, others: np.ndarray, most: int) -> np.ndarray:
        """Of ``others``, closest first, those closer to i than to any chosen before; then the closest rest."""
        if len(others) <= most:
            return others
        near = self.unit[others]
        to_i, among = near @ self.unit[i], near @ near.T
        order = np.argsort(-to_i, kind="stable")
        closest = np.full(len(others), -np.inf)  # similarity to the closest chosen one
        chosen, rest = [], []
        for a in order.tolist():
            if len(chosen) == most:
                break
            if to_i[a] > closest[a]:
                chosen.append(a)
                np.maximum(closest, among[a], out=closest)
            else:
                rest.append(a)
        return others[chosen + rest[:most - len(chosen)]]

    def insert(self, i: int, level: int, top: int) -> None:
        query, start = self.unit[i], [self.entry]
        for at in range(top, -1, -1):
            if at > level:
                start = [self.near(query, start, 1, at)[0][1]]
                continue
            start = [j for _, j in self.near(query, start, self.width, at)]
            chosen = self.diverse(i, np.array(start, np.int32), self.degree)
            links = self.links[at]
            links[i, :len(chosen)] = chosen
            for j in chosen.tolist():
                row = links[j]
                if row[-1] < 0:
                    row[np.argmin(row)] = i
                else:
                    row[:] = self.diverse(j, np.append(row, np.int32(i)), len(row))

    def search(self, query: np.ndarray, width: int) -> list[int]:
        start = [self.entry]
        for at in range(len(self.links) - 1, 0, -1):
            start = [self.near(query, start, 1, at)[0][1]]
        return [i for _, i in self.near(query, start, width, 0)]


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def build_index(rows: DataFrame, k: int, rows_per_shard: int = ROWS_PER_SHARD) -> tuple[DataFrame, int]:
    """One row of flat arrays for each shard of (vec_id, vector) rows, and the number of shards.

    Every row is indexed; of equal vectors, as many as k results can need.
    """
    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        ids, x = table["vec_id"].to_numpy(), vec.matrix(table["vector"], np.float64)
        # Equal vectors share one place in the graph, which lists their ids in turn.
        _, first, place = np.unique(x, axis=0, return_index=True, return_inverse=True)
        place = np.argsort(np.argsort(first))[place.ravel()]
        order = np.argsort(place, kind="stable")
        graph = Graph(unit(x[np.sort(first)]).astype(np.float32))
        shape = np.array([graph.entry, *[links.shape[1] for links in graph.links]], np.int32)
        return pa.table({
            "shard": table["shard"][:1], "ids": pa.array([np.stack([ids[order], place[order]]).tobytes()]),
            "vectors": pa.array([x[np.sort(first)].tobytes()]), "levels": pa.array([shape.tobytes()]),
            "links": pa.array([b"".join(links.tobytes() for links in graph.links)])})

    dealt, shards = vec.deal(rows, k, rows_per_shard)
    path = job_dir(rows.sparkSession, "neighbour-graphs")
    dealt.groupBy("shard").applyInArrow(build, INDEX).write.parquet(path)
    return rows.sparkSession.read.parquet(path), shards


def nearest(rows: DataFrame, queries: DataFrame, k: int = 5, width: int = 128,
            rows_per_shard: int = ROWS_PER_SHARD) -> DataFrame:
    """The k nearest vectors found for each query: (query_id, rank, vec_id, score), by largest cosine.

    ``rows`` has ``vec_id`` and ``embedding``, ``queries`` some of its rows; a query is never
    its own neighbour. Vectors that are null, all 0, or hold a null or non-finite component
    take no part. Ties go to the smaller vec_id. Scores are exact; which vectors are found is
    approximate, the better the larger ``width``.
    """
    def search(index: pa.Table, questions: pa.Table) -> pa.Table:
        asked, q = questions["query_id"].to_numpy(), vec.matrix(questions["vector"], np.float64)
        uq, out = unit(q), []
        for row in index.to_pylist():
            ids, place = np.frombuffer(row["ids"], np.int64).reshape(2, -1)
            x = np.frombuffer(row["vectors"]).reshape(-1, row["shard"]["length"])
            ux = unit(x)
            n, (entry, *degrees) = len(x), np.frombuffer(row["levels"], np.int32).tolist()
            flat, links = np.frombuffer(row["links"], np.int32), []
            for degree in degrees:
                links.append(flat[:n * degree].reshape(n, degree))
                flat = flat[n * degree:]
            graph = Graph(ux.astype(np.float32), links, entry)
            starts = np.searchsorted(place, np.arange(n + 1))
            for i, own in enumerate(asked.tolist()):
                found = np.array(graph.search(uq[i].astype(np.float32), width))
                score = ux[found] @ uq[i]
                hits = []
                for at in np.lexsort((ids[starts[found]], -score)):
                    if len(hits) > k:
                        break
                    same = ids[starts[found[at]]:starts[found[at] + 1]]
                    hits += [(own, int(j), float(score[at])) for j in same if j != own]
                out += hits
        return pa.table({"query_id": pa.array([h[0] for h in out], pa.int64()), "vec_id": pa.array([h[1] for h in out], pa.int64()),
                         "score": pa.array([h[2] for h in out], pa.float64())})

    index, shards = build_index(vec.usable(rows, allow_zero=False), k, rows_per_shard)
    asked = vec.usable(queries, allow_zero=False).withColumnRenamed("vec_id", "query_id")
    found = vec.meet(index, asked, shards, search, "double")
    return vec.best(found, k)
