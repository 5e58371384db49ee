"""Removing passages that an earlier document has already, found with suffix arrays.

A passage counts if it is 50 bytes or longer. To find all such repeats without one suffix array
of the whole corpus, texts are anchored: of every stretch of 50 bytes, the 24-byte piece with the
smallest hash is an anchor. Equal stretches have equal anchors, so:

1. Each block of documents asks which of its anchors occur in another document too.
2. Around those, it sends the surrounding bytes to the shard of the anchor, where a suffix array
   brings equal stretches together, and learns which of them begin in an earlier document.

Equal texts are settled beforehand: all but the first go wholly.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.llm.buffers import append_column, batched, pieces, text_buffer
from logweave.llm.jaccard import mix
from logweave.llm.suffixes import Text
from logweave.session import job_dir

LENGTH = 50
ANCHOR = 24
BEFORE = LENGTH - ANCHOR  # bytes before an anchor that a stretch around it can reach
AROUND = BEFORE + LENGTH
STARTS = AROUND - LENGTH + 1
STEP = 1 << 14  # places hashed at a time
SORTED_WINDOWS = 1 << 14  # windows around different anchors that are sorted together
BLOCK_BYTES = 1 << 20
SHARD_BYTES = 8 << 20  # text behind each shard of anchors
LAST = np.iinfo(np.int64).max  # stands for a missing id
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[:span - width], values[width - span:]) if span < width else values


def piece_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each place on."""
    factor = np.uint64(0x9E3779B97F4A7C15)
    piece = (data.astype(np.uint64) + np.uint64(1)) * factor
    for span in (1, 2, 4):
        left = piece[:-span] * np.uint64(0xBF58476D1CE4E5B9)
        piece = (left ^ (left >> np.uint64(31))) + piece[span:]
    longer = piece[:-8] * factor
    longer = (longer ^ (longer >> np.uint64(29))) + piece[8:]
    return mix(longer[:-8] * factor + piece[16:])


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Place, row and hash of every anchor, and the hash of the anchor of the 50 bytes from each place
    on, after ``BEFORE`` zeros."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    width = LENGTH - ANCHOR + 1
    piece = np.zeros(len(data) - ANCHOR + 1, np.uint64)
    least = np.zeros(len(piece) + width - 1, np.uint64)
    # In steps that fit into a processor's cache.
    for i in range(0, len(piece), STEP):
        piece[i:i + STEP] = piece_hashes(data[i:i + STEP + ANCHOR - 1])
    for i in range(0, len(piece) - width + 1, STEP):
        least[width - 1 + i:][:min(STEP, len(piece) - width + 1 - i)] = _sliding(piece[i:i + STEP + width - 1], width, np.minimum)
    at = [i + np.flatnonzero(_sliding(least[i:i + STEP + width - 1], width, np.maximum) == piece[i:i + STEP]) for i in range(0, len(piece), STEP)]
    at = np.concatenate(at)
    least = np.append(least, np.zeros(width - 1, np.uint64))
    row = np.searchsorted(offsets, at, side="right") - 1
    inside = at + ANCHOR <= offsets[row + 1]
    return at[inside], row[inside], piece[at[inside]], least


def surroundings(data: np.ndarray, offsets: np.ndarray, least: np.ndarray, at: np.ndarray, row: np.ndarray,
                 hashes: np.ndarray) -> np.ndarray:
    """The bytes of all stretches that have these anchors, and how many places around an anchor are
    cut off on either side, as other stretches or other texts begin there."""
    own = least[at[:, None] + np.arange(STARTS)] == hashes[:, None]
    lead = np.maximum(BEFORE - (at - offsets[row]), np.argmax(own, axis=1))
    tail = np.maximum(at + LENGTH - offsets[row + 1], np.argmax(own[:, ::-1], axis=1))
    place = np.arange(AROUND)
    out = np.zeros((len(at), AROUND + 2), np.uint8)
    here = (at - BEFORE)[:, None] + place
    known = (place >= lead[:, None]) & (place < AROUND - tail[:, None])
    out[:, :AROUND] = np.where(known, data[np.clip(here, 0, max(len(data) - 1, 0))], 0)
    out[:, AROUND], out[:, AROUND + 1] = lead, tail
    return out


def distinct(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of a byte matrix, and which of them each row is."""
    _, first, which = np.unique(np.ascontiguousarray(windows).view(f"V{windows.shape[1]}").ravel(), return_index=True, return_inverse=True)
    return windows[first], which


def repeated_starts(windows: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each window, the places (as bits) where 50 bytes start that a smaller owner's window has as well.

    Only windows around the same anchor can share them. So an anchor whose windows are all alike needs
    no sorting, and the others are sorted in groups of bounded size.
    """
    kinds, which = distinct(windows)
    first = np.full(len(kinds), LAST)
    np.minimum.at(first, which, owner)
    place = np.arange(STARTS)
    inside = (place >= kinds[:, AROUND, None]) & (place < STARTS - kinds[:, AROUND + 1, None].astype(int))
    earliest = np.where(inside, first[:, None], LAST)
    anchor = distinct(kinds[:, BEFORE:BEFORE + ANCHOR])[1].ravel()
    several = np.flatnonzero(np.bincount(anchor)[anchor] > 1)
    several = several[np.argsort(anchor[several], kind="stable")]
    group = anchor[several]
    cuts = np.flatnonzero(np.diff(np.searchsorted(group, group) // SORTED_WINDOWS)) + 1
    for part in np.split(several, cuts) if len(several) else ():
        earliest[part] = earliest_starts(kinds[part], first[part])
    return ((earliest[which] < owner[:, None]) * (1 << np.arange(STARTS, dtype=np.uint32))).sum(axis=1).astype(np.uint32)


def earliest_starts(kinds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each place in distinct windows, the smallest owner of the 50 bytes from there on."""
    lead, tail = kinds[:, AROUND].astype(np.int64), kinds[:, AROUND + 1].astype(np.int64)
    symbols = kinds[:, :AROUND].astype(np.uint16) + 1
    place = np.arange(AROUND)
    known = (place >= lead[:, None]) & (place < AROUND - tail[:, None])
    length = known.sum(axis=1)
    keep = np.append(known, np.ones((len(kinds), 1), bool), axis=1)
    text = Text(np.append(symbols, np.zeros((len(kinds), 1), np.uint16), axis=1)[keep], LENGTH)
    order = text.sort()
    kind = np.repeat(np.arange(len(kinds)), length + 1)
    begin = np.arange(len(kind)) - np.repeat(np.cumsum(length + 1) - length - 1, length + 1)
    # Neighbours in the suffix array that share 50 bytes form a group; its smallest owner has them first.
    order = order[begin[order] + LENGTH <= length[kind[order]]]
    shared = text.common_prefixes(order)
    earliest = np.full((len(kinds), STARTS), LAST)
    if len(order):
        heads = np.flatnonzero(shared[order] < LENGTH)
        heads = heads if len(heads) and heads[0] == 0 else np.append(0, heads)
        least = np.minimum.reduceat(first[kind[order]], heads)
        earliest[kind[order], begin[order] + lead[kind[order]]] = np.repeat(least, np.diff(heads, append=len(order)))
    return earliest


def spans_of(starts: np.ndarray, size: int) -> np.ndarray:
    """The merged (start, end) runs covered by 50 bytes from each start."""
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + LENGTH, -1)
    covered = np.concatenate([[False], np.cumsum(edge)[:-1] > 0, [False]])
    return np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2)


class Block:
    """Documents that are handled together, read from their packed rows."""

    def __init__(self, packed: bytes):
        self.rows = pa.ipc.open_stream(packed).read_all().combine_chunks().to_batches()[0]
        self.data, self.offsets = text_buffer(self.rows.column("text"))
        ids = self.rows.column("doc_id")
        self.ids = ids.fill_null(LAST).to_numpy(zero_copy_only=False)
        self.copy = self.rows.column("_copy").to_numpy(zero_copy_only=False)
        at, row, hashes, self.least = anchors(self.data, self.offsets)
        unique = ~self.copy[row]
        self.at, self.row = at[unique], row[unique]
        self.hashes, self.which = np.unique(hashes[unique], return_inverse=True)

    def keys(self, shards: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct anchors as 32-bit keys by shard. The lowest bit says that two documents here have it."""
        low, high = np.full(len(self.hashes), len(self.ids)), np.full(len(self.hashes), -1)
        np.minimum.at(low, self.which, self.row)
        np.maximum.at(high, self.which, self.row)
        return shard_of(self.hashes, shards), (self.hashes.astype(np.uint32) & ~np.uint32(1)) | (low < high)

    def windows(self, shards: int, shared: np.ndarray) -> tuple[np.ndarray, ...]:
        """Shard, window and first owner of what surrounds shared anchors; and place, row and window of each."""
        wanted = shared[self.which]
        at, row, hashes = self.at[wanted], self.row[wanted], self.hashes[self.which[wanted]]
        found = surroundings(self.data, self.offsets, self.least, at, row, hashes)
        whole = found[:, AROUND].astype(int) + found[:, AROUND + 1] < STARTS
        at, row, hashes = at[whole], row[whole], hashes[whole]
        found, which = distinct(found[whole])
        owner, shard = np.full(len(found), LAST), np.zeros(len(found), np.int64)
        np.minimum.at(owner, which, self.ids[row])
        shard[which] = shard_of(hashes, shards)
        return shard, found, owner, at, row, which


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(shards)).astype(np.int64)


def by_shard(shard: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """Each shard with its part of the columns, packed in their order."""
    order = np.argsort(shard, kind="stable")
    cuts = np.flatnonzero(np.diff(shard[order])) + 1
    for part in np.split(order, cuts):
        if len(part):
            yield int(shard[part[0]]), [pa.compress(np.ascontiguousarray(c[part]).tobytes(), "zstd", asbytes=True) if c.ndim > 1
                                        else c[part].tobytes() for c in columns]


def from_shards(shard: np.ndarray, replies: list[dict] | None, dtype: type) -> np.ndarray:
    """Undo ``by_shard`` for one column of the replies."""
    out = np.zeros(len(shard), dtype)
    order = np.argsort(shard, kind="stable")
    parts = sorted(replies or [], key=lambda r: r["shard"])
    if len(order):
        out[order] = np.frombuffer(b"".join(r["reply"] for r in parts), dtype)
    return out


def _ask(blocks: DataFrame, question: Callable[[dict], Iterator[tuple[int, list[bytes]]]],
         answer: Callable[[list[dict]], list[bytes]]) -> DataFrame:
    """Let blocks ask shards: (block, replies), with one reply from every shard that was asked."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                asked = [(row["block"], shard, *parts, *[b""] * (2 - len(parts))) for shard, parts in question(row)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*asked)) or [()] * 4, (pa.string(), pa.int64(), pa.binary(), pa.binary()))],
                                                 names=["block", "shard", "first", "second"])

    def reply(asked: pa.Table) -> pa.Table:
        rows = asked.to_pylist()
        return pa.table({"block": asked["block"], "shard": asked["shard"], "reply": pa.array(answer(rows), pa.binary())})

    return (blocks.mapInArrow(ask, "block string, shard long, first binary, second binary")
            .groupBy("shard").applyInArrow(reply, "block string, shard long, reply binary")
            .groupBy("block").agg(F.collect_list(F.struct("shard", "reply")).alias("replies")))


def _which_shared(asked: list[dict]) -> list[bytes]:
    keys = np.frombuffer(b"".join(r["first"] for r in asked), np.uint32)
    found, which, count = np.unique(keys >> np.uint32(1), return_inverse=True, return_counts=True)
    many = np.bincount(which, keys & np.uint32(1), len(found)) > 0
    shared = ((count > 1) | many)[which]
    return [part.tobytes() for part in np.split(shared, np.cumsum([len(r["first"]) // 4 for r in asked])[:-1])]


def _which_repeated(asked: list[dict]) -> list[bytes]:
    owner = [np.frombuffer(r["second"], np.int64) for r in asked]
    windows = [np.frombuffer(pa.decompress(r["first"], len(o) * (AROUND + 2), "zstd", asbytes=True), np.uint8) for r, o in zip(asked, owner)]
    found = repeated_starts(np.concatenate(windows).reshape(-1, AROUND + 2), np.concatenate(owner))
    return [part.tobytes() for part in np.split(found, np.cumsum([len(o) for o in owner])[:-1])]


def remove(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """``docs`` (doc_id, text, ...) with what is left of each text once repeated passages are gone.

    A byte goes if it is covered by 50 bytes that also start in a document with a smaller doc_id,
    judged on the texts as they came. Adds ``kept`` (the bytes left, which may cut a character, or
    with ``as_text`` a string without the characters that a cut has broken),
    ``n_removed`` and ``removed``, the runs that went as (start, end) byte offsets. A null text
    counts as empty, a null doc_id as larger than all others; rows with equal ids do not affect
    each other. Columns of these names in the input are replaced; all others are kept.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "repeats")
    docs = batched(docs).drop("kept", "n_removed", "removed", "_copy", "_sum")
    payload = F.col("text").cast("binary")
    digests = docs.select("doc_id", F.sha1(payload).alias("_sum"), F.octet_length(payload).alias("size")).where(F.col("size") >= LENGTH)
    firsts = digests.groupBy("_sum", "size").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    copies = digests.join(firsts, ["_sum", "size"]).where("doc_id > first").select("doc_id", "_sum", F.lit(True).alias("_copy")).distinct()
    marked = (docs.withColumn("_sum", F.sha1(payload)).join(copies, ["doc_id", "_sum"], "left")
              .select(*docs.columns, F.coalesce("_copy", F.lit(False)).alias("_copy")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", BLOCK_BYTES):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(part)
                size = text_buffer(part.column("text"))[1][-1]
                yield pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().hex]), pa.array([int(size)], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                                 names=["block", "size", "rows"])

    marked.mapInArrow(pack, "block string, size long, rows binary").write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    shards = max(1, (blocks.agg(F.sum("size")).first()[0] or 0) // SHARD_BYTES)

    def ask_anchors(row: dict) -> Iterator[tuple[int, list[bytes]]]:
        yield from by_shard(*Block(row["rows"]).keys(shards))

    def shared_windows(block: Block, replies: list[dict] | None) -> tuple[np.ndarray, ...]:
        return block.windows(shards, from_shards(shard_of(block.hashes, shards), replies, np.bool_))

    def ask_windows(row: dict) -> Iterator[tuple[int, list[bytes]]]:
        shard, found, owner, *_ = shared_windows(Block(row["rows"]), row["replies"])
        yield from by_shard(shard, found, owner)

    _ask(blocks, ask_anchors, _which_shared).write.parquet(f"{folder}/shared")
    known = blocks.join(spark.read.parquet(f"{folder}/shared"), "block", "left")
    _ask(known, ask_windows, _which_repeated).withColumnRenamed("replies", "repeated").write.parquet(f"{folder}/repeated")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Block(row["rows"])
                shard, found, owner, at, line, which = shared_windows(block, row["replies"])
                bits = from_shards(shard, row["repeated"], np.uint32)[which]
                # Where an earlier document of this block has the same window, all of it is repeated.
                later, place = block.ids[line] > owner[which], np.arange(STARTS)
                inside = (place >= found[which, AROUND][:, None]) & (place < STARTS - found[which, AROUND + 1].astype(int)[:, None])
                hit = ((bits[:, None] >> place.astype(np.uint32)) & np.uint32(1)).astype(bool) | (later[:, None] & inside)
                starts = np.unique(((at - BEFORE)[:, None] + place)[hit])
                ends = np.searchsorted(starts, block.offsets)
                kept, spans = [], []
                for n, (a, b) in enumerate(zip(block.offsets, block.offsets[1:])):
                    runs = np.array([[0, b - a]]) if block.copy[n] else spans_of(starts[ends[n]:ends[n + 1]] - a, b - a)
                    edges = np.concatenate([[0], runs.ravel(), [b - a]]).reshape(-1, 2)
                    kept.append(b"".join(block.data[a + x:a + y].tobytes() for x, y in edges))
                    spans.append([{"start": int(x), "end": int(y)} for x, y in runs])
                out = block.rows.drop_columns(["_copy"])
                left = pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
                out = append_column(out, "kept", left)
                out = append_column(out, "n_removed", pa.array([sum(s["end"] - s["start"] for s in x) for x in spans], pa.int64()))
                yield append_column(out, "removed", pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))))

    schema = T.StructType([*docs.schema.fields, T.StructField("kept", T.StringType() if as_text else T.BinaryType()), T.StructField("n_removed", T.LongType()),
                           T.StructField("removed", SPANS)])
    return known.join(spark.read.parquet(f"{folder}/repeated"), "block", "left").mapInArrow(cut, schema)
