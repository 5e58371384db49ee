"""Vector codes against plain rounds over all distances, on made-up vectors with odd rows."""

import numpy as np
import pytest

from logweave.llm import codes


def plain(x, parts, entries, rounds):
    """Codes, errors and codebooks of whole-number vectors, measuring every distance in every round."""
    x = np.pad(x, ((0, 0), (0, -x.shape[1] % parts))).reshape(len(x), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for done in range(rounds + 1):
        distance = ((x[:, :, None] - books) ** 2).sum(axis=-1)
        near = distance.argmin(axis=-1)
        if done == rounds:
            return near, distance.min(axis=-1).sum(axis=1), books
        for p in range(parts):
            for e in set(near[:, p].tolist()):
                mine = x[near[:, p] == e, p]
                books[p, e] = mine.sum(axis=0) // len(mine)


@pytest.mark.parametrize("rounds,length,entries", [(2, 12, 16), (5, 10, 9), (1, 4, 300)])
def test_codes_match_all_distances(spark, rounds, length, entries):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(240, length)) + rng.integers(0, 4, (240, 1))).astype(np.float32)
    x[60:130] = x[5]  # many copies of one vector
    x[130:160] = np.round(x[130:160])  # ties
    rows = [(i, "a", "b", v.tolist()) for i, v in enumerate(x)]
    odd = [(900, "a", "b", None), (901, "a", "b", [float("nan")] * length), (902, "a", "b", [None] * length), (903, "a", "b", []),
           (904, "a", "b", [1.0]), (905, "a", "b", [float("inf")] * length), (906, "a", "b", [1e9] * length)]
    table = spark.createDataFrame(rows + odd + [(None, "a", "b", x[0].tolist())], "id long, code string, whole string, embedding array<float>").repartition(3)
    entries = min(entries, 256)
    found, books = codes.compress(table, "id", parts=4, entries=entries, rounds=rounds)
    near, error, want = plain(np.floor(np.vstack([x, x[:1]]).astype(float) * 256).astype(int), 4, entries, rounds)
    assert books.text() == ",".join(map(str, want.ravel()))
    got = {r.id: (list(r.code), r.error, r.whole) for r in found.collect()}
    assert got == {i: (near[n].tolist(), error[n], "b") for n, i in enumerate([*range(240), None])}


def test_no_vectors_and_one_vector(spark):
    schema = "id long, embedding array<float>"
    found, books = codes.compress(spark.createDataFrame([], schema), "id")
    assert found.count() == 0 and books.text() == ""
    found, _ = codes.compress(spark.createDataFrame([(1, [0.5] * 16), (1, [0.5] * 16)], schema), "id")
    assert [(r.error, set(r.code)) for r in found.collect()] == [(0, {0})] * 2


def test_bounds_spare_most_searches():
    """After a small move, few parts need all entries, and the bounds stay below the true distances."""
    rng = np.random.default_rng(0)
    x, book = rng.integers(-200, 200, (2000, 4)), rng.integers(-200, 200, (64, 4))
    near, bounds, _ = codes.search(x, book, 16)
    moved = book + rng.integers(-2, 3, book.shape)
    moves = np.sqrt(codes.squares(book, moved))
    near, bounds, distance, needed = codes.update(x, moved, moves, near, bounds)
    true = np.sort(codes.squares(x[:, None], moved), axis=1)
    assert (distance == true[:, 0]).all() and (needed <= 16).mean() > 0.99 and (needed == 0).mean() > 0.5
    rest = codes.squares(x[:, None], moved).astype(float)
    np.put_along_axis(rest, near, np.inf, axis=1)
    assert (bounds[:, -1] ** 2 <= rest.min(axis=1)).all()
    assert codes.enough(np.bincount(needed, minlength=256), 16) <= 16
