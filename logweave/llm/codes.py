"""Vector compression: each part of a vector becomes the number of the nearest entry in a codebook.

Codebooks are fitted in rounds, all in whole numbers, so every run gives the same codes. Between
rounds each part keeps its nearest entries with lower bounds of their distance, and one outer bound
for all other entries. When entries move, the bounds shrink by as much. A part whose own entry is
still nearer than all bounds stays where it is; only the others are measured again, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.llm.buffers import batched
from logweave.session import job_dir

SCALE = 256
LARGEST = 1 << 24  # components from here on would overflow exact distances
CHUNK = 1 << 20  # numbers held at once while distances are measured
SLACK = 1e-6  # relative error allowed to the bounds, far above that of their arithmetic
SPILL = 0.01  # share of parts that may need more bounds than are kept


@dataclass
class Codebooks:
    """``entries`` (part, entry, place) and how far each moved in the last round, or None at first."""

    entries: np.ndarray
    moves: np.ndarray | None = None
    kept: int = 0  # entries for which each part keeps a bound, beside its own

    def renewed(self, sums: np.ndarray, counts: np.ndarray, kept: int) -> Codebooks:
        """Every used entry replaced by the floored mean of its parts."""
        means = sums // np.maximum(counts, 1)[:, :, None]
        entries = np.where(counts[:, :, None] > 0, means, self.entries)
        return Codebooks(entries, np.sqrt(squares(entries, self.entries)), kept)

    def text(self) -> str:
        """All numbers by part, entry and place."""
        return ",".join(map(str, self.entries.ravel().tolist()))


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances along the last axis."""
    return ((a - b) ** 2).sum(axis=-1)


def by_distance(distance: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both, with each row ordered by distance, ties to the lower entry."""
    order = np.lexsort((entry, distance), axis=-1)
    return np.take_along_axis(distance, order, 1), np.take_along_axis(entry, order, 1)


def ordered(bounds: np.ndarray) -> np.ndarray:
    """Bounds lowered until none exceeds a later one, which keeps them true."""
    return np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1]


def search(x: np.ndarray, book: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each row of ``x`` and the ``kept`` next ones, their bounds with the outer
    bound last, and the squared distance to the nearest."""
    distance, entry = by_distance(squares(x[:, None], book), np.broadcast_to(np.arange(len(book)), (len(x), len(book))))
    bounds = np.append(np.sqrt(distance[:, 1:]), np.full((len(x), 1), np.inf), axis=1)[:, :kept + 1]
    return entry[:, :kept + 1], bounds * (1 - SLACK), distance[:, 0]


def update(x: np.ndarray, book: np.ndarray, moves: np.ndarray, near: np.ndarray,
           bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What ``search`` gives, from the entries and bounds kept before the book moved; and how many
    bounds each row needed."""
    near, kept = near.copy(), near.shape[1] - 1
    bounds = ordered(bounds - np.append(moves[near[:, 1:]], np.full((len(x), 1), moves.max()), axis=1))
    distance = squares(x, book[near[:, 0]])
    needed = (bounds <= np.sqrt(distance)[:, None] * (1 + SLACK)).sum(axis=1)
    unsure = np.flatnonzero(needed)
    found, near[unsure] = by_distance(squares(x[unsure, None], book[near[unsure]]), near[unsure])
    distance[unsure] = found[:, 0]
    bounds[unsure, :kept] = np.sqrt(found[:, 1:]) * (1 - SLACK)
    bounds = ordered(bounds)
    lost = np.flatnonzero(bounds[:, kept] <= np.sqrt(distance) * (1 + SLACK))
    near[lost], bounds[lost], distance[lost] = search(x[lost], book, kept)
    needed[lost] = kept + 1
    return near, bounds, distance, needed


def enough(needed: np.ndarray, kept: int) -> int:
    """How many bounds to keep next, from how many parts needed 0, 1, 2... of them this time."""
    return min(kept, max(1, int(np.searchsorted(np.cumsum(needed), (1 - SPILL) * needed.sum()))))


def whole_numbers(vector: str) -> Column:
    """floor(256 * x) of every component; null if one is missing, not finite or too large."""
    x = F.transform(F.col(vector), lambda v: F.floor(v.cast("double") * SCALE))
    fits = F.forall(F.col(vector), lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) * SCALE < LARGEST))
    return F.when(fits & (F.size(vector) > 0), x)


STATE = [T.StructField("code", T.BinaryType()), T.StructField("near", T.BinaryType()), T.StructField("bounds", T.BinaryType()),
         T.StructField("needed", T.BinaryType()), T.StructField("error", T.LongType())]


def cut(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """Vectors of equal length as (vector, part, place), with zeros at the end where parts are longer."""
    x = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return np.pad(x, ((0, 0), (0, parts * width - x.shape[1]))).reshape(-1, parts, width)


def _unpack(column: pa.Array, dtype: type, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), parts, -1)


def _assign(rows: DataFrame, books: Codebooks) -> DataFrame:
    """(row, whole) with the entries nearest to each part, updating what an earlier round kept."""
    parts, entries, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, CHUNK // (entries * width))
            for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
                x = cut(part.column("whole"), parts, width)
                if books.moves is None:
                    found = [(*search(x[:, p], books.entries[p], books.kept), np.zeros(len(x), int)) for p in range(parts)]
                else:
                    own, near = (_unpack(part.column(c), np.uint8, parts) for c in ("code", "near"))
                    near, bounds = np.append(own, near, axis=2), _unpack(part.column("bounds"), np.float32, parts)
                    # The first bound that is no longer kept becomes the outer one, as it is below all others.
                    near, bounds = near[:, :, :books.kept + 1], bounds[:, :, :books.kept + 1]
                    found = [update(x[:, p], books.entries[p], books.moves[p], near[:, p], bounds[:, p]) for p in range(parts)]
                near, bounds, distance, needed = (np.stack(f, axis=1) for f in zip(*found))
                # Rounding to 32 bits may raise a bound, by less than the slack.
                packed = [near[:, :, 0].astype(np.uint8), near[:, :, 1:].astype(np.uint8), bounds.astype(np.float32), needed.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("whole"), *(pa.array([r.tobytes() for r in c], pa.binary()) for c in packed),
                     pa.array(distance.sum(axis=1), pa.int64())], names=["row", "whole", *(f.name for f in STATE)])

    return batched(rows).mapInArrow(run, T.StructType([rows.schema["row"], rows.schema["whole"], *STATE]))


def _totals(rows: DataFrame, books: Codebooks) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum and number of the parts at each entry, and how many parts needed 0, 1, 2... bounds.

    Each task adds up its rows first, so what it sends on depends on the codebooks' size alone.
    """
    parts, entries, width = books.entries.shape
    size = parts * entries * width

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + parts * entries + 256, np.int64)
        for batch in batches:
            x = cut(batch.column("whole"), parts, width).reshape(-1, width)
            at = (_unpack(batch.column("code"), np.uint8, parts)[:, :, 0] + np.arange(parts) * entries).ravel()
            np.add.at(total[:size].reshape(-1, width), at, x)
            total[size:-256] += np.bincount(at, minlength=parts * entries)
            total[-256:] += np.bincount(_unpack(batch.column("needed"), np.uint8, parts).ravel(), minlength=256)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["place", "total"])

    found = (batched(rows).select("whole", "code", "needed").mapInArrow(run, "place long, total long")
             .groupBy("place").agg(F.sum("total").alias("total")).toArrow())
    total = np.zeros(size + parts * entries + 256, np.int64)
    total[found["place"].to_numpy()] = found["total"].to_numpy()
    return total[:size].reshape(books.entries.shape), total[size:-256].reshape(parts, entries), total[-256:]


def compress(vectors: DataFrame, order: str, vector: str = "embedding", parts: int = 16, entries: int = 64,
             rounds: int = 2) -> tuple[DataFrame, Codebooks]:
    """``vectors`` with a ``code`` in place of the vector and its squared ``error``; and the codebooks.

    Components count as floor(256 * x). A vector is cut into ``parts`` equal parts, with zeros at
    its end if need be. Each part has a codebook of ``entries`` (256 at most), which starts as that
    part of the vectors first by ``order``, nulls last. In each of ``rounds``, every entry becomes the
    floored mean of the parts nearest to it, ties to the lower entry; unused entries stay. ``code``
    holds one byte for each part.

    Left out are vectors that are null or empty, hold null or non-finite components or such of
    65,536 and more, or differ in length from most. Repeated rows each get the same code; an
    empty table gives no rows and empty codebooks. Columns called ``code`` and ``error`` in the input are
    replaced, all others kept.
    """
    spark, folder = vectors.sparkSession, job_dir(vectors.sparkSession, "codes")
    others = [c for c in vectors.columns if c not in (vector, "code", "error")]
    (vectors.select(F.struct(*others).alias("row"), whole_numbers(vector).alias("whole")).where("whole IS NOT NULL")
     .write.parquet(f"{folder}/whole"))
    rows = spark.read.parquet(f"{folder}/whole")
    by = [F.col(f"row.{order}").asc_nulls_last(), F.col("whole")]
    usual = rows.groupBy(F.size("whole").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = usual.length if usual else 1
    rows = rows.where(F.size("whole") == length)
    start = np.array([r.whole for r in rows.orderBy(*by).select("whole").limit(entries).collect()], np.int64).reshape(-1, length)
    width = -(-length // parts)
    start = np.pad(start, ((0, 0), (0, parts * width - length))).reshape(len(start), parts, width)
    books = Codebooks(np.ascontiguousarray(start.transpose(1, 0, 2)), kept=len(start) // 4)
    if usual:
        for number in range(rounds):
            _assign(rows, books).write.parquet(f"{folder}/{number}")
            rows = spark.read.parquet(f"{folder}/{number}")
            sums, counts, needed = _totals(rows, books)
            books = books.renewed(sums, counts, enough(needed, books.kept) if number else books.kept)
    _assign(rows, books).select("row", "code", "error").write.parquet(f"{folder}/codes")
    return spark.read.parquet(f"{folder}/codes").select("row.*", "code", "error"), books
