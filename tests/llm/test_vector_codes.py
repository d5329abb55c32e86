"""Vector compression against rounds that compare every part with every entry."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.vector_codes import compress_vectors, nearest, reassign
from tests.conftest import data_dir

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def expected(rows, parts=4, rounds=4):
    """{key: (code, error)} and the codebooks."""
    kept = sorted((k, v) for k, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    whole = np.array([[math.floor(1024 * float(np.float32(x))) for x in v] for _, v in kept], dtype=object)
    codes, errors, books = [], 0, []
    for points in np.split(whole, parts, axis=1):
        book = points[:256].copy()
        for turn in range(rounds + 1):
            distances = ((points[:, None] - book[None]) ** 2).sum(axis=2)
            index = [min(range(len(book)), key=lambda e: (d[e], e)) for d in distances]
            if turn < rounds:
                for e in set(index):
                    mine = points[[i == e for i in index]]
                    book[e] = mine.sum(axis=0) // len(mine)
        codes.append(index)
        errors = errors + distances[np.arange(len(points)), index]
        books.append(book)
    return {k: (bytes(c), int(e)) for (k, _), c, e in zip(kept, zip(*codes), errors)}, books


def test_same_codes_as_full_comparison(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 8))
    rows = [(i, [float(x) for x in np.round(centres[i % 40] + rng.normal(scale=0.2, size=8), 1)]) for i in range(600)]
    rows += [(i, rows[0][1]) for i in range(600, 700)]
    rows += [(800, None), (801, []), (802, [None] + [0.0] * 7), (803, [math.nan] * 8), (804, [math.inf] + [0.0] * 7), (805, [-0.0] * 8), (806, [5e4] * 8)]
    vectors = spark.createDataFrame([(*r, 1, "clash") for r in rows], SCHEMA).repartition(5)
    coded, books = compress_vectors(vectors)
    want, want_books = expected([r for r in rows if r[0] != 801])
    assert {r.vec_id: (bytes(r.codes), r.error) for r in coded.collect()} == want
    assert all((a == b).all() for a, b in zip(books, want_books))


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(None, [1.0, 2.0, 3.0, 4.0], None, ""), (1, [0.5] * 4, None, "")], SCHEMA)
    coded, books = compress_vectors(few, keep=["label"])
    assert {(r.vec_id, bytes(r.codes), r.error, r.label) for r in coded.collect()} == {(1, b"\0\0\0\0", 0, None), (None, b"\1\1\1\1", 0, None)}
    assert [len(b) for b in books] == [2] * 4
    coded, books = compress_vectors(few.limit(0))
    assert coded.count() == 0 and sum(map(len, books)) == 0


def test_stored_distances_give_the_same_assignment():
    rng = np.random.default_rng(2)
    points, entries = rng.integers(-3, 4, (500, 2)), rng.integers(-3, 4, (30, 2))
    index, distance = nearest(points, entries)
    for share in (0.0, 0.1, 0.9, 1.0):
        moved = rng.random(30) < share
        after = entries + moved[:, None] * rng.integers(-2, 3, (30, 2))
        got, want = reassign(points, after, moved, index, distance), nearest(points, after)
        assert (got[0] == want[0]).all() and (got[1] == want[1]).all()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_codes_of_all_vectors(spark, folder):
    folder = data_dir(folder)
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    codes, books = expected([(r.vec_id, r.embedding) for r in rows])
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    errors = Counter()
    for r in rows:
        errors[r.label] += codes.get(r.vec_id, (b"", 0))[1]
    want = {(r.vec_id, codes[r.vec_id][0].hex(), codes[r.vec_id][1], errors[r.label], digest) for r in rows if r.vec_id in codes}
    assert set(map(tuple, jobs.vector_codes(spark, folder).collect())) == want
