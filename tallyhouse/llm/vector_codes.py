"""Compressing vectors to a byte for each part, with codebooks learned from all of them.

Vectors are scaled to whole numbers, so that every distance and mean is exact. A round
assigns every part to the nearest entry of its codebook and then moves each entry to the
mean of its parts. Only active entries cost time: a part whose entry stayed where it was
keeps its stored distance and is compared with the entries that moved, since all others
are as far away as before. Parts whose own entry moved are compared with all.

A round is one pass over a table in the shared folder; the codebooks, of a fixed size, are
all that reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from tallyhouse.llm.shared import stored, stored_for_now

ENTRIES = 256
EXACT = 1 << 53


def _packed(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix, each as bytes."""
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int64) * width
    return pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def _unpacked(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(-1, width)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index, squared distance) of each point's nearest entry, the first of equal ones."""
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    # Floating-point products are faster and exact while all sums stay below 2**53.
    kind = np.float64 if 4 * points.shape[1] * int(largest) ** 2 < EXACT else np.int64
    p, e = points.astype(kind), entries.astype(kind)
    distances = (p * p).sum(axis=1)[:, None] - 2 * (p @ e.T) + (e * e).sum(axis=1)
    index = distances.argmin(axis=1)
    return index, distances[np.arange(len(p)), index].astype(np.int64)


def reassign(points: np.ndarray, entries: np.ndarray, moved: np.ndarray, index: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``nearest`` gives, from what it gave before the entries ``moved`` changed."""
    index, distance = index.astype(np.int64), distance.copy()
    active, all_anew = np.flatnonzero(moved), moved[index]
    if all_anew.any():
        index[all_anew], distance[all_anew] = nearest(points[all_anew], entries)
    rest = np.flatnonzero(~all_anew)
    if len(active) and len(rest):
        found, near = nearest(points[rest], entries[active])
        found = active[found]
        better = (near < distance[rest]) | ((near == distance[rest]) & (found < index[rest]))
        index[rest[better]], distance[rest[better]] = found[better], near[better]
    return index, distance


class Round:
    """Assigns parts in one pass. ``books`` is shared by broadcast: a codebook for each part
    and which of its entries moved."""

    def __init__(self, books, bounds: list[int], limit: int, scale: int, keep: list[str]) -> None:
        self.books, self.bounds, self.limit, self.scale, self.keep = books, bounds, limit, scale, keep

    def whole(self, column: pa.Array) -> np.ndarray:
        values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * self.scale)
        return np.clip(values, -self.limit, self.limit).astype(np.int32).reshape(-1, self.bounds[-1])

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = list(zip(self.bounds, self.bounds[1:]))
        sums = [np.zeros((len(entries), b - a), dtype=np.int64) for (entries, _), (a, b) in zip(self.books.value, spans)]
        uses = [np.zeros(len(entries), dtype=np.int64) for entries, _ in self.books.value]
        for batch in batches:
            if "vector" in batch.schema.names:
                # Rows that only carry sums have no vector.
                batch = batch.filter(batch.column("vector").is_valid())
                vectors = _unpacked(batch.column("vector"), np.int32, self.bounds[-1])
                codes = _unpacked(batch.column("codes"), np.uint8, len(spans)).copy()
                distances = _unpacked(batch.column("distances"), np.int64, len(spans)).copy()
            else:
                vectors, codes = self.whole(batch.column("_values")), None
                distances = np.zeros((len(vectors), len(spans)), dtype=np.int64)
            if not len(vectors):
                continue
            new = np.zeros((len(vectors), len(spans)), dtype=np.uint8)
            for part, ((entries, moved), (a, b)) in enumerate(zip(self.books.value, spans)):
                points = vectors[:, a:b].astype(np.int64)
                if codes is None:
                    index, distances[:, part] = nearest(points, entries)
                else:
                    index, distances[:, part] = reassign(points, entries, moved, codes[:, part], distances[:, part])
                new[:, part] = index
                order = np.argsort(index, kind="stable")
                firsts = np.flatnonzero(np.diff(index[order], prepend=-1))
                sums[part][index[order[firsts]]] += np.add.reduceat(points[order], firsts, axis=0)
                uses[part] += np.bincount(index, minlength=len(entries))
            kept = [batch.column(name) for name in self.keep]
            packed = [_packed(vectors), _packed(new), _packed(distances), pa.array(distances.sum(axis=1))]
            nothing = [pa.nulls(len(vectors), kind) for kind in (pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.int64())]
            yield pa.RecordBatch.from_arrays(kept + packed + nothing, [*self.keep, *STATE.names])
            kinds = [column.type for column in kept]
        rows = [(p, int(e), sums[p][e].tolist(), int(n)) for p, counts in enumerate(uses) for e, n in enumerate(counts) if n]
        if rows:
            nothing = [pa.nulls(len(rows), kind) for kind in [*kinds, pa.binary(), pa.binary(), pa.binary(), pa.int64()]]
            part, entry, total, n = zip(*rows)
            found = [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(total, pa.list_(pa.int64())), pa.array(n, pa.int64())]
            yield pa.RecordBatch.from_arrays(nothing + found, [*self.keep, *STATE.names])


# A pass gives a row for each vector, and for each entry in use a row with the sum of the
# task's parts there.
STATE = StructType(
    [StructField(name, BinaryType()) for name in ("vector", "codes", "distances")]
    + [StructField("error", LongType()), StructField("part", IntegerType()), StructField("entry", IntegerType())]
    + [StructField("sums", ArrayType(LongType())), StructField("n", LongType())]
)


def _moved(state: DataFrame, books: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Codebooks with every used entry at the mean of its parts, rounded down."""
    sums = state.where("entry is not null").select("part", "entry", "n", F.posexplode("sums").alias("at", "value"))
    sums = sums.groupBy("part", "entry", "at").agg(F.sum(F.col("value").cast("decimal(38)")).alias("total"), F.sum("n").alias("n"))
    new = [entries.copy() for entries, _ in books]
    for row in sums.collect():
        new[row.part][row.entry, row.at] = int(row.total) // row.n
    return [(after, (after != before).any(axis=1)) for after, (before, _) in zip(new, books)]


def compress_vectors(
    vectors: DataFrame, parts: int = 4, rounds: int = 4, scale: int = 1024, key: str = "vec_id", vector: str = "embedding", keep: Sequence[str] = ()
) -> tuple[DataFrame, list[np.ndarray]]:
    """The rows of ``vectors`` as (key, ``keep`` columns, codes, error), and the codebooks.

    ``codes`` has a byte for each of ``parts`` consecutive parts: its entry in that part's
    codebook. ``error`` is the squared distance between the vector and its entries. Both work on
    the whole numbers floor(scale * x). Codebooks start as the parts of the 256 smallest keys;
    with fewer vectors they are smaller. Equal distances go to the lower entry, and unused
    entries stay.

    Left out are NULL vectors and those with a NULL, NaN or infinite component or with another
    length than most. Numbers so large that distances would not fit in 63 bits count as the
    largest that do. Rows may repeat; NULL keys come last. Other columns are not read.
    """
    spark, keep = vectors.sparkSession, [c for c in keep if c != key]
    plain = vectors.where(F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))))
    lengths = plain.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths.size if lengths else 0
    bounds = [size * i // parts for i in range(parts + 1)]
    plain = plain.where(F.size(vector) == size)

    limit = math.isqrt((1 << 62) // max(size, 1)) // 2
    start = plain.orderBy(F.col(key).asc_nulls_last(), F.col(vector)).select(vector).limit(ENTRIES).collect()
    first = np.array([row[0] for row in start], dtype=np.float64).reshape(len(start), size)
    first = np.clip(np.floor(first * scale), -min(limit, 2**31 - 1), min(limit, 2**31 - 1)).astype(np.int64)
    books = [(first[:, a:b], np.ones(len(first), dtype=bool)) for a, b in zip(bounds, bounds[1:])]

    names = [f"_kept{i}" for i in range(len(keep) + 1)]
    source = plain.select(*[F.col(c).alias(n) for c, n in zip([key, *keep], names)], F.col(vector).alias("_values"))
    schema = StructType([*source.schema.fields[:-1], *STATE.fields])

    def assigned(rows: DataFrame, books: list[tuple[np.ndarray, np.ndarray]]) -> DataFrame:
        return rows.mapInArrow(Round(spark.sparkContext.broadcast(books), bounds, min(limit, 2**31 - 1), scale, names), schema)

    with ExitStack() as last:
        state = source
        for _ in range(rounds):
            with ExitStack() as before:
                now = before.enter_context(stored_for_now(assigned(state, books), "vector-codes"))
                last.close()
                last.push(before.pop_all())
            books, state = _moved(now, books), now.select(*names, "vector", "codes", "distances")
        done = assigned(state, books).where("codes is not null").select(*[F.col(n).alias(c) for c, n in zip([key, *keep], names)], "codes", "error")
        return stored(done, "compressed-vectors"), [entries for entries, _ in books]
