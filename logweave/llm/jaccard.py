"""Near duplicates by the Jaccard similarity of word shingles, exactly and without comparing all pairs.

Similar sets differ in few shingles. So if the universe of shingle hashes is cut into more
segments than that, similar sets agree wholly on one segment at least. Each set is filed under
what it holds in each segment, and only sets that meet there are compared.

The number of segments depends on the size of the sets, which are taken in bands; sets of
similar size share a band. Segments that a set leaves empty tell nothing, and neither do those
that hold only shingles of wide-spread passages, so a sample tells which shingles to leave out.
A set that fills too few segments without those is filed with them as well. If that is still too
few, it is also filed under each segment less one shingle, which makes up for two differences
instead of one; and if even that is too little, its empty segments count too. The number of
segments is chosen so that all this costs the fewest entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import erf, exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.buffers import PIECE_BYTES, batched, pieces, text_buffer
from logweave.llm.graph import connected
from logweave.session import job_dir

WIDTH = 5  # words in a shingle
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)
POWERS = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, np.uint64))
ENTRIES_PER_BUCKET = 2_000_000
BLOCK = 1000  # members of a meeting that are compared with as many others in one go
MEMBERS_PER_PART = 20_000
MOST_PAIRS = 1 << 21  # pairs that a task holds before it rules out those that cannot be similar
LINKABLE = "doc_id IS NOT NULL AND n_shingles > 0"
SAMPLE, COMMON = 10_000, 3  # documents looked at for common shingles, and how many of them have one


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of the texts, A-Z in lower case, and n + 1 offsets of each text's words."""
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = inside[inner]
    at = np.flatnonzero(inside)
    starts = np.flatnonzero(begins[at])
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    length = np.diff(starts, append=len(at))
    place = np.arange(len(at)) - np.repeat(starts, length)
    value = (LOWER[data[at]] + np.uint64(1)) * POWERS[place & 4095]
    far = np.flatnonzero(place >> 12)  # beyond the table of powers, the page counts as well
    value[far] = mix(value[far] + (place[far] >> 12).astype(np.uint64))
    value = mix(np.add.reduceat(value, starts) + length.astype(np.uint64))
    return value, np.searchsorted(at[starts], offsets)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    words, ends = word_hashes(*text_buffer(column))
    joined = words.copy()
    for i in range(1, WIDTH):
        joined = joined[:-1] * np.uint64(0xBF58476D1CE4E5B9) + words[i:]
    joined = mix(joined)
    for start, end in zip(ends, ends[1:]):
        if end - start >= WIDTH:
            yield np.unique(joined[start:end - WIDTH + 1])
        elif end > start:
            few = np.array([end - start], np.uint64)
            for word in words[start:end]:
                few = few * np.uint64(0xBF58476D1CE4E5B9) + word
            yield mix(few)
        else:
            yield np.zeros(0, np.uint64)


class Bands:
    """Size bands and the number of segments in each, for a least similarity of ``percent`` %.

    Similar sets are in the same band or in neighbouring ones, so entries are made for pairs of
    neighbours: a set takes part in its own band's and in the lower band's.
    """

    def __init__(self, percent: int):
        if not 50 <= percent <= 100:
            raise ValueError("percent must be from 50 to 100")
        self.percent, self.floors = percent, [1]

    def of(self, size: int) -> int:
        while self.floors[-1] <= size or len(self.floors) < 3:
            self.floors.append(self.floors[-1] * 100 // self.percent + 1)
        return int(np.searchsorted(self.floors, size, side="right")) - 1

    @lru_cache(maxsize=None)
    def plan(self, band: int) -> tuple[int, int]:
        """The segments of a band and its upper neighbour, and how many of them a set must fill."""
        self.of(self.floors[-1])
        while len(self.floors) < band + 3:
            self.floors.append(self.floors[-1] * 100 // self.percent + 1)
        small = self.floors[band + 1] - 1
        large = min(self.floors[band + 2] - 1, small * 100 // self.percent)
        need = (small + large) * (100 - self.percent) // (100 + self.percent) + 1
        least = self.floors[band]

        def entries(segments: int) -> float:
            empty = exp(-least / segments)
            filled, spread = segments * (1 - empty), sqrt(segments * empty * (1 - empty)) + 0.3
            return segments + least * (1 + erf((need - filled) / spread / sqrt(2))) / 2

        tried = range(need, 3 * need + 3, max(1, need // 50))
        return min(tried, key=entries), need


def entries(found: np.ndarray, common: np.ndarray, bands: Bands) -> np.ndarray:
    """The keys under which a set of sorted shingle hashes is filed, given sorted common hashes."""
    own, keys = bands.of(len(found)), []
    rare = found
    if len(common):
        rare = found[common[np.minimum(np.searchsorted(common, found), len(common) - 1)] != found]
    for band in {own, max(own - 1, 0)}:
        segments, need = bands.plan(band)
        sums, filled, _ = _segments(rare, segments)
        keys.append(_keys(sums, filled, 2 * band))
        if len(filled) >= need:
            continue
        # Of two sets that both come here, each is filed in full; any other partner fills enough by itself.
        sums, filled, counts = _segments(found, segments)
        keys.append(_keys(sums, filled, 2 * band + 1))
        if len(filled) >= need:
            continue
        less = np.repeat(sums, counts) - mix(found + np.uint64(1))
        where, several = np.repeat(filled, counts), np.repeat(counts, counts) > 1
        if len(filled) + (counts > 1).sum() < need:
            several[:] = True
            empty = np.setdiff1d(np.arange(segments, dtype=np.uint64), filled)
            keys.append(_keys(np.zeros(len(empty), np.uint64), empty, 2 * band + 1))
        keys.append(_keys(less[several], where[several], 2 * band + 1))
    return np.unique(np.concatenate(keys))


def _segments(found: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum, number and size of each segment that is not empty."""
    at = ((found >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(at, prepend=np.uint64(segments)))
    if not len(starts):
        return found[:0], at, starts
    return np.add.reduceat(mix(found + np.uint64(1)), starts), at[starts], np.diff(starts, append=len(found))


def _keys(sums: np.ndarray, segment: np.ndarray, kind: int) -> np.ndarray:
    return mix(sums + mix(segment + np.uint64(kind << 40)))


def sketch(found: np.ndarray) -> bytes:
    """How many hashes fall into each part of their range, in half as many parts at least (a power of 2)."""
    bits = max(len(found) // 2, 1).bit_length()
    return np.minimum(np.bincount((found >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits), 255).astype(np.uint8).tobytes()


def may_be_similar(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """Whether the sets numbered ``a`` and ``b`` can be similar: they differ by no less than their sketches do."""
    small, large = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
    possible = small * 100 >= large * percent
    length = np.array([len(x) for x in sketches])
    place = np.zeros(len(sketches), np.int64)
    table = {}
    for parts in np.unique(length):
        which = np.flatnonzero(length == parts)
        place[which] = np.arange(len(which))
        table[parts] = np.frombuffer(b"".join(sketches[i] for i in which), np.uint8).reshape(-1, parts)
    kind = length[a] * (1 << 32) + length[b]
    for both in np.unique(kind[possible]):
        rows = np.flatnonzero(possible & (kind == both))
        parts_a, parts_b = int(both) >> 32, int(both) & 0xFFFFFFFF
        step = max(1, (1 << 22) // max(parts_a, parts_b))
        for part in (rows[i:i + step] for i in range(0, len(rows), step)):
            # Parts of the finer sketch add up to those of the other.
            x, y = (table[n][place[w[part]]].astype(np.int16).reshape(len(part), min(parts_a, parts_b), -1).sum(axis=2)
                    for n, w in ((parts_a, a), (parts_b, b)))
            differ = np.abs(x - y).sum(axis=1)
            possible[part] = differ * (100 + percent) <= (small[part] + large[part]) * (100 - percent)
    return possible


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if min(len(a), len(b)) * 100 < max(len(a), len(b)) * percent:
        return False
    common = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _profiles(docs: DataFrame) -> DataFrame:
    """Each document's shingle count, a digest of its set and a sketch of it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                sets = list(shingle_sets(part.column("text")))
                digests = [(int(mix(s).sum()) << 64 | int(mix(s + np.uint64(7)).sum())).to_bytes(16, "big") for s in sets]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                                                  pa.array([sketch(s) for s in sets], pa.binary())],
                                                 names=["doc_id", "n_shingles", "digest", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, digest binary, sketch binary")


def _sets(docs: DataFrame) -> DataFrame:
    """Each document's packed set of shingle hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([s.tobytes() for s in shingle_sets(part.column("text"))], pa.binary())],
                                                 names=["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles binary")


def _common(docs: DataFrame, rows: int) -> np.ndarray:
    """Hashes of shingles that several of about ``SAMPLE`` documents have. Any choice gives right
    results; a good one keeps documents apart that share no more than a common passage."""
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1.0, SAMPLE / max(rows, 1)) * (1 << 30))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*shingle_sets(piece.column("text"))]).view(np.int64))], names=["shingle"])

    found = (docs.where(part).select("text").mapInArrow(run, "shingle long").groupBy("shingle").count()
             .where(F.col("count") >= COMMON).select("shingle").toArrow())
    return np.sort(found["shingle"].to_numpy().astype(np.int64).view(np.uint64))


def _meetings(docs: DataFrame, percent: int, buckets: int, common: np.ndarray) -> DataFrame:
    """The distinct lists of documents that are filed under a common key."""
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for batch in batches:
            for part in pieces(batch, "text", 4 * PIECE_BYTES):
                found = [entries(s, common, bands) if len(s) else s for s in shingle_sets(part.column("text"))]
                key = np.concatenate(found)
                doc = np.repeat(part.column("doc_id").to_numpy(), [len(k) for k in found])
                bucket = (key >> np.uint64(32)) % np.uint64(buckets)
                order = np.argsort(bucket.astype(np.uint16 if buckets < 1 << 16 else np.uint32), kind="stable")
                key, doc, bucket = key[order].astype(np.uint32), doc[order], bucket[order]
                starts = np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets)))
                cuts = list(zip(starts, [*starts[1:], len(key)]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[starts].astype(np.int64)), pa.array([key[a:b].tobytes() for a, b in cuts], pa.binary()),
                     pa.array([doc[a:b].tobytes() for a, b in cuts], pa.binary())], names=["bucket", "keys", "docs"])

    def meet(filed: pa.Table) -> pa.Table:
        key = np.frombuffer(b"".join(filed["keys"].to_pylist()), np.uint32)
        doc = np.frombuffer(b"".join(filed["docs"].to_pylist()), np.int64)
        order = np.lexsort((doc, key)) if len(key) < 1000 else np.argsort(key, kind="stable")
        key, doc = key[order], doc[order]
        starts = np.flatnonzero(np.diff(key, prepend=key[0] ^ np.uint32(1)))
        counts = np.diff(starts, append=len(key))
        lists = {tuple(sorted(doc[a:a + n].tolist())) for a, n in zip(starts[counts > 1], counts[counts > 1])}
        return pa.table({"docs": pa.array([list(x) for x in lists], pa.list_(pa.int64()))})

    return (docs.select("doc_id", "text").mapInArrow(file, "bucket long, keys binary, docs binary")
            .groupBy("bucket").applyInArrow(meet, "docs array<long>").distinct())


def _possible(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that may be similar by their sizes and sketches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.arange(batch.num_rows)
            both = [*batch.column("of_a").to_pylist(), *batch.column("of_b").to_pylist()]
            kept = may_be_similar(n, n + len(n), np.array([r["n_shingles"] for r in both], np.int64), [r["sketch"] for r in both], percent)
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    of = F.struct("n_shingles", "sketch")
    return (pairs.join(profiles.select(F.col("doc_id").alias("b"), of.alias("of_b")), "b")
            .join(profiles.select(F.col("doc_id").alias("a"), of.alias("of_a")), "a")
            .select("a", "b", "of_a", "of_b").mapInArrow(run, "a long, b long"))


def across(members: np.ndarray, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sorted members but those within the largest group, the smaller of each pair first."""
    _, group, size = np.unique(roots, return_inverse=True, return_counts=True)
    inside, others = members[group == size.argmax()], members[group != size.argmax()]
    a, b = (others[i] for i in np.triu_indices(len(others), 1))
    a, b = np.append(a, np.repeat(others, len(inside))), np.append(b, np.tile(inside, len(others)))
    return np.minimum(a, b), np.maximum(a, b)


def _apart(meetings: DataFrame, roots: DataFrame, profiles: DataFrame, percent: int, folder: str,
           members: int = MEMBERS_PER_PART) -> DataFrame:
    """Pairs who met among others, are in different groups and may still be similar.

    Documents that ``roots`` does not have are groups of their own. A task compares about ``members``
    members of meetings. The largest group of a meeting is cut into blocks, and so are all its other members;
    each of the latter's blocks meets all blocks but no two blocks of the largest group meet.
    """
    member = (meetings.where(F.size("docs") > 2).select(F.xxhash64("docs").alias("meeting"), F.explode("docs").alias("id"))
              .join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")))
    several = (member.groupBy("meeting", "root").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("meeting").agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.max("n").alias("inside"), F.sum("n").alias("all"))
               .where("inside < all").select("meeting", "largest", F.expr(f"ceil(inside / {BLOCK})").alias("blocks"),
                                             F.expr(f"ceil((all - inside) / {BLOCK})").alias("others")))
    work = (member.join(several, "meeting")
            .withColumn("own", F.expr("pmod(xxhash64(id), if(root = largest, blocks, others))"))
            .withColumn("piece", F.explode(F.expr("""if(root = largest, transform(sequence(0, others - 1), o -> xxhash64(meeting, 0, own, o)), concat(
                transform(sequence(0, blocks - 1), b -> xxhash64(meeting, 0, b, own)),
                transform(filter(sequence(0, others - 1), o -> o <> own), o -> xxhash64(meeting, 1, least(o, own), greatest(o, own)))))""")))
            .select("piece", "id", "root").join(profiles.withColumnRenamed("doc_id", "id"), "id"))

    path = f"{folder}/apart"
    work.write.parquet(path)
    work = meetings.sparkSession.read.parquet(path)
    parts = work.count() // members + 1

    def compare(rows: pa.Table) -> pa.Table:
        ids, first, which = np.unique(rows["id"].to_numpy(), return_index=True, return_inverse=True)
        roots, sizes = rows["root"].to_numpy()[first], rows["n_shingles"].to_numpy()[first]
        sketches = rows["sketch"].take(pa.array(first)).to_pylist()
        piece = rows["piece"].to_numpy()
        order = np.argsort(piece, kind="stable")
        found: list[np.ndarray] = []
        waiting: list[np.ndarray] = []

        def settle() -> None:
            """Keep those of the waiting pairs that may be similar."""
            pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *waiting]))
            found.append(pairs[may_be_similar(pairs >> 32, pairs & 0xFFFFFFFF, sizes, sketches, percent)])
            waiting.clear()

        for part in np.split(which[order], np.flatnonzero(np.diff(piece[order])) + 1):
            part = np.sort(part)
            a, b = across(part, roots[part]) if len(part) > 50 else (part[i] for i in np.triu_indices(len(part), 1))
            new = roots[a] != roots[b]
            waiting.append((a[new] << 32) | b[new])
            if sum(map(len, waiting)) > MOST_PAIRS:
                settle()
        settle()
        kept = np.unique(np.concatenate(found))
        return pa.table({"a": ids[kept >> 32], "b": ids[kept & 0xFFFFFFFF]})

    return (work.withColumn("part", F.pmod("piece", F.lit(parts))).groupBy("part").applyInArrow(compare, "a long, b long").distinct())


def _links(pairs: DataFrame, docs: DataFrame, percent: int, folder: str) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets of shingles are similar. Works on files in ``folder``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [similar(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64), percent)
                    for x, y in zip(batch.column("of_a"), batch.column("of_b"))]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    spark = docs.sparkSession
    pairs.write.parquet(f"{folder}-pairs")
    pairs = spark.read.parquet(f"{folder}-pairs")
    paired = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "doc_id")
    _sets(docs.select("doc_id", "text").join(paired.hint("shuffle_hash"), "doc_id", "left_semi")).write.parquet(f"{folder}-sets")
    sets = spark.read.parquet(f"{folder}-sets")
    return (pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b")
            .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .select("a", "b", "of_a", "of_b").mapInArrow(run, "a long, b long"))


def _keep(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _meet(docs: DataFrame, percent: int, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Profiles of all documents, the copies (doc_id, first) among them, and the meetings of the others.

    Documents with equal sets are one from here on, that with the smallest id.
    """
    profiles = _keep(_profiles(docs), f"{folder}/profiles")
    linkable = profiles.where(LINKABLE)
    classes = linkable.groupBy("n_shingles", "digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    copies = _keep(linkable.join(classes, ["n_shingles", "digest"]).where("doc_id > first").select("doc_id", "first"), f"{folder}/copies")
    # Lists of ids grow with the corpus, so they are never sent to all tasks.
    usable = (docs.select("doc_id", "text").where("doc_id IS NOT NULL")
              .join(copies.select("doc_id").hint("shuffle_hash"), "doc_id", "left_anti"))
    rows, shingles = profiles.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    buckets = max(8, int(shingles * 0.7) // ENTRIES_PER_BUCKET + 1)
    return profiles, copies, _keep(_meetings(usable, percent, buckets, _common(usable, rows)), f"{folder}/meetings")


def components(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The group of near duplicates that each document belongs to: (doc_id, n_shingles, component_id).

    Documents are linked if their sets of distinct 5-word shingles (A-Z in lower case; fewer words
    make one shingle) have a Jaccard similarity of ``percent`` % or more. ``component_id`` is the
    smallest doc_id that links lead to. Texts that are null or have no words are linked with nothing,
    and so are rows without a doc_id, whose component is null. Rows that repeat a doc_id must repeat
    its text.
    """
    folder = job_dir(docs.sparkSession, "near-duplicates")
    docs = batched(docs)
    profiles, copies, meetings = _meet(docs, percent, folder)

    # First everyone who meets is compared with the first of them; most groups are whole after that.
    stars = (meetings.select(F.col("docs")[0].alias("a"), F.explode("docs").alias("b")).where("a < b").distinct())
    stars = _keep(stars, f"{folder}/stars")
    sizes = profiles.where(LINKABLE).select("doc_id", "n_shingles", "sketch")
    links = _keep(_links(_possible(stars, sizes, percent), docs, percent, f"{folder}/first"), f"{folder}/links")
    roots = _keep(connected(links), f"{folder}/roots")

    # Then those who met without coming into one group are compared with each other.
    others = _apart(meetings, roots, sizes, percent, folder).join(stars, ["a", "b"], "left_anti")
    roots = _keep(connected(links.union(_links(others, docs, percent, f"{folder}/others"))), f"{folder}/all-roots")

    found = (copies.join(roots.withColumnRenamed("id", "first"), "first", "left").select("doc_id", F.coalesce("root", "first").alias("root"))
             .union(roots.select("id", "root"))).distinct()
    return (profiles.join(found, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")))


def all_links(docs: DataFrame, percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """Every link between different sets of shingles, and who shares a set: (a, b) and (doc_id, first).

    Documents are linked by the rule of ``components``. Of those with equal sets, only the one with
    the smallest id is in ``a`` < ``b``; the second table has the ``first`` id of each document with
    an id. Links grow with the square of a group's different texts.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "near-duplicate-links")
    docs = batched(docs)
    profiles, copies, meetings = _meet(docs, percent, folder)
    sizes = profiles.where(LINKABLE).select("doc_id", "n_shingles", "sketch").dropDuplicates(["doc_id"])
    couples = meetings.where(F.size("docs") == 2).select(F.col("docs")[0].alias("a"), F.col("docs")[1].alias("b")).where("a < b")
    no_roots = spark.createDataFrame([], "id long, root long")
    # Pairs within groups count as well, so a task gets fewer members to hold no more pairs.
    met = _possible(couples, sizes, percent).union(_apart(meetings, no_roots, sizes, percent, folder, MEMBERS_PER_PART // 10))
    links = _keep(_links(met.distinct(), docs, percent, f"{folder}/all").distinct(), f"{folder}/links")
    ids = profiles.where("doc_id IS NOT NULL").select("doc_id").distinct()
    return links, ids.join(copies.distinct(), "doc_id", "left").select("doc_id", F.coalesce("first", "doc_id").alias("first"))


def count_links(links: DataFrame, firsts: DataFrame) -> DataFrame:
    """How many others each document is linked with, equal ones included: (doc_id, n_links), from what ``all_links`` gives."""
    sharing = firsts.groupBy("first").agg(F.count(F.lit(1)).alias("n"))
    others = (links.union(links.select("b", "a")).join(sharing.withColumnRenamed("first", "b"), "b")
              .groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others")))
    return (firsts.join(sharing.join(others, "first", "left"), "first")
            .select("doc_id", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")))
