"""Joining texts by the Jaccard similarity of their word shingles.

Every text that reaches the threshold with another is found, without comparing all
pairs:

* Sizes. Similar sets have similar sizes, so sets are compared within size bands.
* Tiles. A band cuts the range of hashes into more parts than two similar sets can
  have differences. Some part is then the same in both. A set goes to the tiles named
  by its band, a part and the part's content; similar sets meet in at least one.
* Bitmaps. For sets in a tile, hashed bitmaps of 2,048 bits bound the overlap from
  above, by counting bits.
* Exact check. The remaining pairs intersect their sorted shingle arrays.

A set is named by 64 bits of its digest, so equal sets are one. In a tile, sets are compared with one pivot; only
sets of tiles that this leaves unconnected are then compared with each other, in blocks
of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import reduce
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.shared import ROWS_AT_ONCE, TEXT_BATCHES, HashFilter, perhaps_in, settings, stored, stored_for_now
from tallyhouse.llm.shingles import mix, shingle_set, word_hashes

BITMAP_WORDS = 32
BLOCK_SETS = 1024
TILES_AT_ONCE = 1 << 19

# Every step writes a table, so no shuffle is read by a later one.
SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"} | TEXT_BATCHES

# Tiles are counted in buckets, one for this much text: about 4 million tiles.
LEAST_BUCKET_BITS = 8
BUCKET_BYTES = 1 << 25


class Bands:
    """Which tiles a set of shingles belongs to, for a similarity of ``percent`` %."""

    def __init__(self, percent: int) -> None:
        if not 50 <= percent <= 100:
            raise ValueError("percent must be from 50 to 100")
        self.percent = percent
        # A band's upper size is that of two steps of the largest size ratio.
        self.tops = [1]
        while self.tops[-1] < 1 << 40:
            self.tops.append(max(self.tops[-1] + 1, self.tops[-1] * 10_000 // percent**2))

    def differences(self, size: int) -> int:
        """The most shingles that are in only one of two similar sets, one of this size."""
        return size * (100 - self.percent) // self.percent

    def tiles(self, shingles: np.ndarray) -> np.ndarray:
        """The tiles of a sorted set. Of the parts that hold shingles, the first ones
        suffice, one more than there can be differences: the first part that two similar
        sets share is among them in both. A set with too few such parts also goes to the
        tiles of its empty parts."""
        size = len(shingles)
        if not size:
            return shingles
        band = int(np.searchsorted(self.tops, size))
        bands = [band] + [band + 1] * (size * 100 // self.percent > self.tops[band])
        needed, found = self.differences(size) + 1, []
        for band in bands:
            most = self.differences(self.tops[band])
            parts = np.uint64(most * 21 // 20 + 4 if most else 1)
            part = ((shingles >> np.uint64(32)) * parts) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            names = part[starts[:needed]]
            content = np.add.reduceat(mix(shingles), starts)[:needed]
            if len(starts) < needed:
                empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), names)
                names, content = np.concatenate((names, empty)), np.concatenate((content, np.zeros_like(empty)))
            found.append(mix(content + mix(names + np.uint64(band << 40))))
        return np.concatenate(found)


def _name(shingles: np.ndarray) -> int | None:
    """The name of a set, from its content; None for an empty one."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), signed=True) if len(shingles) else None


def _bitmap(shingles: np.ndarray) -> bytes:
    bits = np.zeros(64 * BITMAP_WORDS, dtype=np.uint8)
    bits[shingles % np.uint64(len(bits))] = 1
    return np.packbits(bits).tobytes()


def _alone(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bits that only the first of two bitmaps has."""
    return np.bitwise_count(a & ~b).sum(axis=-1, dtype=np.int64)


def _possible(size_a, bits_a, size_b, bits_b, percent: int) -> np.ndarray:
    """Whether two sets can be similar: a bit that only one has is a difference."""
    most = np.minimum(size_a - _alone(bits_a, bits_b), size_b - _alone(bits_b, bits_a))
    return most * 100 >= (size_a + size_b - most) * percent


def _bitmaps(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=np.uint64).reshape(-1, BITMAP_WORDS)


def _groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``keys``, batched so that the rows of a key stay together."""
    held = None
    for batch in batches:
        batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
        values = batch[keys].to_numpy()
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1))
        cut = cuts[-1] + 1 if len(cuts) else 0
        if cut:
            yield batch.iloc[:cut]
        held = batch.iloc[cut:]
    if held is not None and len(held):
        yield held


def _only_wanted(rows: DataFrame, wanted: DataFrame, name: str) -> DataFrame:
    """``rows`` without most of those whose hash ``name`` is not in ``wanted``."""
    return rows.where(perhaps_in(wanted, name)(F.col(name)))


class SharedTiles:
    """Which tiles more than one set goes to, found before any set is named.

    Most tiles have one set, so their names are all that is counted. A name is its first bits:
    a bucket and 32 more. Tasks send each bucket the 32 bits only, repeats combined. Two names
    may begin alike; the sets of such tiles are told apart later.
    """

    def __init__(self, texts: DataFrame, words: int, bands: Bands) -> None:
        size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self.bits = max(LEAST_BUCKET_BITS, (size // BUCKET_BYTES).bit_length())

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            seen: set[int] = set()
            held, n = [], 0
            for batch in batches:
                for found in word_hashes(list(batch["text"])):
                    shingles = shingle_set(found, words)
                    name = _name(shingles)
                    if name is not None and name not in seen:
                        seen.add(name)
                        held.append(self.names(bands.tiles(shingles)))
                        n += len(held[-1])
                    if n >= TILES_AT_ONCE:
                        yield self.blocks(held)
                        held, n = [], 0
            if n:
                yield self.blocks(held)

        def repeated(blocks: pd.DataFrame) -> pd.DataFrame:
            names = np.sort(np.concatenate([np.frombuffer(b, dtype=np.uint32) for b in blocks["names"]]))
            again = np.unique(names[1:][names[1:] == names[:-1]])
            return pd.DataFrame({"tile": (int(blocks["bucket"].iloc[0]) << 32) + again.astype(np.int64)})

        blocks = texts.select("text").mapInPandas(count, "bucket int, names binary")
        with stored_for_now(blocks.groupBy("bucket").applyInPandas(repeated, "tile long"), "shared-tiles") as shared:
            self.shared = HashFilter(shared, "tile")

    def names(self, tiles: np.ndarray) -> np.ndarray:
        return tiles >> np.uint64(32 - self.bits)

    def blocks(self, held: list[np.ndarray]) -> pd.DataFrame:
        names, counts = np.unique(np.concatenate(held), return_counts=True)
        names = np.repeat(names, np.minimum(counts, 2))
        buckets = names >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1])))
        parts = np.split(names.astype(np.uint32), starts[1:])
        return pd.DataFrame({"bucket": buckets[starts].astype(np.int32), "names": [p.tobytes() for p in parts]})

    def among(self, tiles: np.ndarray) -> np.ndarray:
        """Those of ``tiles`` that may have more sets."""
        return tiles[self.shared.passes(self.names(tiles))]


def _similar(shared: Column, percent: int) -> Column:
    return shared * 100 >= (F.col("_size_a") + F.col("_size_b") - shared) * percent


@F.pandas_udf(LongType())
def _intersection(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b)], dtype="int64")


def _linked(pairs: DataFrame, shingles: DataFrame, percent: int, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Those of the stored ``pairs`` (a, b, sizes) whose shingle arrays overlap enough.

    A set's array moves once for each of its pairs. So the pairs are dealt to as many rounds
    as keep what one of them moves near the size of all arrays."""
    moved = pairs.agg(F.sum(F.col("_size_a") + F.col("_size_b"))).first()[0] or 0
    rounds = ceil(moved / (shingles.agg(F.sum("_size")).first()[0] or 1)) or 1
    lists, found = shingles.select("_set", "_shingles"), []
    for i in range(rounds):
        part = pairs.where(F.pmod(F.xxhash64("a"), F.lit(rounds)) == i)
        ours = _only_wanted(lists, part.select(F.col("a").alias("_set")), "_set").toDF("a", "_of_a")
        theirs = _only_wanted(lists, part.select(F.col("b").alias("_set")), "_set").toDF("b", "_of_b")
        both = part.join(ours, "a").join(theirs, "b")
        found.append(keep(both.where(_similar(_intersection("_of_a", "_of_b"), percent)).select("a", "b"), "similar-pairs"))
    return reduce(DataFrame.unionByName, found)


def _apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Those of ``pairs`` whose sets are not known to be in one component."""
    for side in ("a", "b"):
        pairs = pairs.join(labels.toDF(side, f"_label_{side}"), side, "left")
    return pairs.where(F.coalesce("_label_a", "a") != F.coalesce("_label_b", "b")).select("a", "b", "_size_a", "_size_b")


def similar_texts(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: (key, n_shingles, component_id).

    Two texts are linked when the sets of their distinct shingles of ``words`` words, A-Z
    lower-cased, share at least ``percent`` % of their union. ``component_id`` is the smallest
    key reachable by links, the row's own included. A text with fewer words is one
    shingle. NULL, empty and blank texts have none and are linked with nothing. Rows may
    share a key. Other columns are not read.
    """
    with settings(docs.sparkSession, SETTINGS), ExitStack() as made:
        found = _grouped(docs, words, percent, key, text, lambda df, label: made.enter_context(stored_for_now(df, label)))
        return stored(found, "similar-texts")


def _grouped(docs: DataFrame, words: int, percent: int, key: str, text: str, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """What ``similar_texts`` returns, from tables that ``keep`` stores until it is written."""
    bands = Bands(percent)

    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("_text"))
    shared_tiles = SharedTiles(texts, words, bands)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Only the first of a task's equal sets lists its tiles, so copies don't crowd them.
        seen: set[int] = set()
        for batch in batches:
            sizes, names, tiles = [], [], []
            for found in word_hashes(list(batch["text"])):
                shingles = shingle_set(found, words)
                name = _name(shingles)
                sizes.append(len(shingles))
                names.append(name)
                tiles.append(None if name in seen else shared_tiles.among(bands.tiles(shingles)).view(np.int64))
                seen.add(name)
            names = pd.array(names, dtype="Int64")
            yield pd.DataFrame({"key": batch["key"], "_text": batch["_text"], "_size": sizes, "_set": names, "_tiles": tiles})

    described = texts.mapInPandas(describe, f"key {kind}, _text long, _size long, _set long, _tiles array<long>")
    with stored_for_now(described, "text-shingles") as found:
        # One row for equal sets, with one of their texts.
        sets = found.where("_set is not null").groupBy("_set").agg(F.min("key").alias("_least"), F.min("_text").alias("_text"))
        sets = keep(sets, "shingle-sets")

        # Dealt by tile once, for the count, the join and dropping repeats.
        members = found.select(F.explode("_tiles").alias("_tile"), "_set").repartition("_tile")
        shared = members.groupBy("_tile").agg(F.min("_set").alias("_pivot"), F.max("_set").alias("_last")).where("_pivot < _last")
        tiles = keep(members.join(shared.drop("_last"), "_tile").distinct(), "tile-members")
        rows = keep(found.select("key", "_size", "_set"), "text-sizes")
    involved = sets.select("_set", "_text").join(tiles.select("_set").distinct(), "_set")

    def list_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (whole[at : at + ROWS_AT_ONCE] for whole in batches for at in range(0, len(whole), ROWS_AT_ONCE)):
            found = [shingle_set(w, words) for w in word_hashes(list(batch["text"]))]
            sizes, bits = [len(s) for s in found], [_bitmap(s) for s in found]
            yield pd.DataFrame({"_set": batch["_set"], "_size": sizes, "_bits": bits, "_shingles": [s.view(np.int64) for s in found]})

    involved = keep(involved, "tile-sets")
    # Copies are joined into one before texts move; the join then finds them in place.
    again = _only_wanted(texts.select("_text", "text"), involved, "_text").groupBy("_text").agg(F.min("text").alias("text")).join(involved, "_text")
    shingles = keep(again.mapInPandas(list_shingles, "_set long, _size long, _bits binary, _shingles array<long>"), "tile-set-shingles")
    facts = shingles.select("_set", "_size", "_bits")

    @F.pandas_udf(BooleanType())
    def possible(size_a: pd.Series, bits_a: pd.Series, size_b: pd.Series, bits_b: pd.Series) -> pd.Series:
        return pd.Series(_possible(size_a.to_numpy(), _bitmaps(bits_a), size_b.to_numpy(), _bitmaps(bits_b), percent))

    spokes = tiles.where("_set <> _pivot").select(F.col("_set").alias("a"), F.col("_pivot").alias("b")).distinct()
    for side in ("a", "b"):
        spokes = spokes.join(facts.toDF(side, f"_size_{side}", f"_bits_{side}"), side)
    spokes = spokes.where(possible("_size_a", "_bits_a", "_size_b", "_bits_b"))
    pairs = keep(spokes.select("a", "b", "_size_a", "_size_b"), "pivot-pairs")
    # A set has a pivot in each of its tiles. One is tried first, which connects most sets;
    # shingles then move only for pairs that may still connect something.
    first = pairs.groupBy("a").agg(F.min(F.struct("b", "_size_a", "_size_b")).alias("_first")).select("a", "_first.*")
    links = _linked(keep(first, "first-pivot-pairs"), shingles, percent, keep)
    others = keep(_apart(pairs, connected_components(links)), "other-pivot-pairs")
    links = links.unionByName(_linked(others, shingles, percent, keep))
    labels = connected_components(links)

    # What the pivots left unconnected: sets of one tile in different components. With two
    # members, the pivot was all there is to compare.
    named = tiles.select("_tile", "_set").join(labels.withColumnRenamed("node", "_set"), "_set", "left")
    named = named.withColumn("component", F.coalesce("component", "_set"))
    apart = named.groupBy("_tile").agg(F.min("component").alias("_low"), F.max("component").alias("_high"), F.count(F.lit(1)).alias("_n"))
    apart = apart.where("_low < _high and _n > 2").select("_tile", F.ceil(F.col("_n") / BLOCK_SETS).cast("int").alias("_parts"))
    rest = keep(named.join(apart, "_tile"), "unconnected-tiles")
    blocks = rest.withColumn("_part", F.pmod(F.xxhash64("_set"), F.col("_parts")).cast("int"))
    blocks = blocks.withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    blocks = blocks.select("_tile", F.least("_part", "_with").alias("_i"), F.greatest("_part", "_with").alias("_j"), "_part", "_set", "component")
    blocks = blocks.join(_only_wanted(facts, rest, "_set"), "_set").repartition("_tile", "_i", "_j").sortWithinPartitions("_tile", "_i", "_j")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _groups(batches, ["_tile", "_i", "_j"]):
            part, own, component, size = (rows[c].to_numpy() for c in ("_part", "_set", "component", "_size"))
            across, bits, found = (rows["_i"] != rows["_j"]).to_numpy(), _bitmaps(rows["_bits"]), [np.zeros((0, 4), dtype=np.int64)]
            block = rows[["_tile", "_i", "_j"]].to_numpy()
            ends = np.append(np.flatnonzero((block[1:] != block[:-1]).any(axis=1)) + 1, len(rows))
            end_of = np.repeat(ends, np.diff(ends, prepend=0))
            for a in range(len(rows)):
                b = np.arange(a + 1, end_of[a])
                b = b[(component[b] != component[a]) & (~across[b] | (part[b] != part[a]))]
                b = b[_possible(size[a], bits[a], size[b], bits[b], percent)] if len(b) else b
                if len(b):
                    low = own[a] < own[b]
                    ends_of = (own[a], own[b], size[a], size[b])
                    found.append(np.column_stack([np.where(low, ends_of[i], ends_of[i ^ 1]) for i in range(4)]))
            yield pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b", "_size_a", "_size_b"])

    crossing = keep(blocks.mapInPandas(compare, "a long, b long, _size_a long, _size_b long").distinct(), "crossing-pairs")
    more = _linked(crossing, shingles, percent, keep)
    if not more.isEmpty():
        labels = connected_components(links.unionByName(more))

    labelled = sets.select("_set", "_least").join(labels.withColumnRenamed("node", "_set"), "_set", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "_set"))
    least = labelled.groupBy("component").agg(F.min("_least").alias("component_id"))
    named = labelled.join(least, "component").select("_set", "component_id")
    empty = rows.where("_set is null").select(F.col("key").alias(key), F.col("_size").alias("n_shingles"), F.col("key").alias("component_id"))
    full = rows.where("_set is not null").join(named, "_set")
    return full.select(F.col("key").alias(key), F.col("_size").alias("n_shingles"), "component_id").unionByName(empty)


def without_similar(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """``docs`` with one row for each group of similar texts, its columns unchanged. Rows
    without words all stay."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    found = similar_texts(rows, words, percent, key="_row", text=text)
    surplus = stored(found.where(F.col("_row") != F.col("component_id")).select("_row"), "surplus-rows")
    return rows.join(surplus, "_row", "left_anti").select(*docs.columns)
