"""Removing long passages that repeat anywhere in a corpus, with suffix arrays.

A passage is a string of ``WIDTH`` bytes. To find equal passages without one suffix array
for everything, passages are dealt to shards by content:

* Every passage is named by the smallest hash among the short strings in it. Equal
  passages have equal names, and neighbouring ones mostly share theirs.
* Names that occur once can't hold a repeat. The others' passages, cut out as blocks of
  neighbours, go to the shard of their name; equal blocks go there once, with a count.
* A shard sorts its blocks into suffix arrays and reads repeats off the common prefixes.
  A shard with a very common name is cut into parts of bounded size, each with its own
  array, and the parts are merged by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.shared import stored
from tallyhouse.llm.shingles import mix
from tallyhouse.llm.suffixes import common_prefixes, contains, suffix_array

WIDTH = 200
GRAM = 64
SPAN = WIDTH - GRAM + 1
PIECE_BYTES = 1 << 20
BLOCK_STARTS = 256
SHARD_BYTES = 2 << 20
PART_BYTES = 4 << 20
SPANS = "array<struct<start:bigint,end:bigint>>"
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values, size = pick(values[:-size], values[size:]), size * 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    hashes, size, factor = _BYTES[data], 1, 0x9E3779B97F4A7C15
    while size < GRAM:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        size, factor = size * 2, factor * factor % (1 << 64)
    return mix(hashes)


def _pieces(data: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """A text in pieces that overlap so that each passage is whole in exactly one."""
    codes = np.frombuffer(data, dtype=np.uint8)
    for at in range(0, len(data) - WIDTH + 1, PIECE_BYTES):
        yield at, codes[at : at + PIECE_BYTES + WIDTH - 1]


def passage_names(data: bytes) -> np.ndarray:
    """The names in a text, once for every place that gives a passage its name."""
    found = [np.zeros(0, dtype=np.uint64)]
    for at, codes in _pieces(data):
        hashes = _gram_hashes(codes)
        names = _sliding(hashes, SPAN, np.minimum)
        edge = np.zeros(SPAN - 1, dtype=np.uint64)
        naming = _sliding(np.concatenate((edge, names, edge)), SPAN, np.maximum) == hashes
        found.append(hashes[naming])
    return np.concatenate(found)


def blocks(data: bytes, wanted: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """(name, start, bytes) of neighbouring passages with the same, wanted name."""
    for at, codes in _pieces(data):
        names = _sliding(_gram_hashes(codes), SPAN, np.minimum)
        cuts = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1], [True])))
        use = np.isin(names[cuts[:-1]], wanted)
        for a, b in zip(cuts[:-1][use].tolist(), cuts[1:][use].tolist()):
            for start in range(a, b, BLOCK_STARTS):
                stop = min(start + BLOCK_STARTS, b)
                yield int(names[a]), at + start, codes[start : stop + WIDTH - 1].tobytes()


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).view(np.int8)))
    return edges[::2], edges[1::2]


def _joined(contents: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, where each block begins, whether a whole passage starts at each byte)."""
    lengths = np.array([len(c) for c in contents], dtype=np.int64)
    begins = np.cumsum(lengths) - lengths
    whole = np.ones(lengths.sum(), dtype=bool)
    for end in begins + lengths:
        whole[end - WIDTH + 1 : end] = False
    return np.frombuffer(b"".join(contents), dtype=np.uint8), begins, whole


def repeated_within(contents: list[bytes], copies: np.ndarray) -> np.ndarray:
    """For each byte of the joined blocks, whether a passage starts there that starts
    anywhere else in them too; a block of several copies repeats itself."""
    text, begins, whole = _joined(contents)
    order = suffix_array(text)
    group = np.cumsum(common_prefixes(text, order, WIDTH) < WIDTH)
    weight = np.where(whole, np.repeat(copies, np.diff(np.append(begins, len(text)))), 0)[order]
    repeated = np.zeros(len(text), dtype=bool)
    repeated[order] = np.bincount(group, weights=weight)[group] > 1
    return repeated & whole


def repeated_across(ours: list[bytes], theirs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The same for passages of each side that the other side holds."""
    sides = []
    for contents in (ours, theirs):
        text, _, whole = _joined(contents)
        order = suffix_array(text)
        sides.append((text, order[whole[order]], whole))
    out = []
    for (text, _, whole), (other, order, _) in (sides, sides[::-1]):
        starts, found = np.flatnonzero(whole), np.zeros(len(text), dtype=bool)
        found[starts] = contains(other, order, text, starts, WIDTH)
        out.append(found)
    return out[0], out[1]


def _compare_parts(group: pd.DataFrame) -> pd.DataFrame:
    """Repeated passages in one part of a shard, or between two: (block, from, to)."""
    out = []
    sides = [own for _, own in group.groupby("_part")]
    if group["_i"].iloc[0] == group["_j"].iloc[0]:
        flags = [repeated_within(list(group["content"]), group["copies"].to_numpy())]
    elif len(sides) == 2:
        flags = repeated_across(*[list(s["content"]) for s in sides])
    else:
        flags = []
    for side, flag in zip(sides, flags):
        begins = _joined(list(side["content"]))[1]
        a, b = _runs(flag)
        block = np.searchsorted(begins, a, side="right") - 1
        out.append(pd.DataFrame({"block": side["block"].to_numpy()[block], "first": a - begins[block], "last": b - begins[block]}))
    return pd.concat(out) if out else pd.DataFrame({"block": [], "first": [], "last": []})


def _cut(data: bytes, firsts: list[int], ends: list[int]) -> tuple[int, list[dict[str, int]], str]:
    """(bytes removed, runs of removed bytes, digest of the rest)."""
    step = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(step, np.asarray(firsts), 1)
    np.add.at(step, np.asarray(ends), -1)
    gone = np.cumsum(step)[:-1] > 0
    kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
    removed = [{"start": a, "end": b} for a, b in zip(*(edge.tolist() for edge in _runs(gone)))]
    return int(gone.sum()), removed, hashlib.sha256(kept).hexdigest()


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: (key, n_bytes, n_removed, n_spans, kept_sha256, removed).

    Texts are UTF-8 bytes, NULL counting as empty. A byte goes if it lies in a string of
    200 bytes that also starts anywhere else: in another row, a copy of this one, or
    later in the same text, overlaps included. Strings never cross rows, and are judged
    before anything is removed. ``removed`` lists the maximal removed runs in order, from
    byte ``start`` to before byte ``end``, and ``n_spans`` counts them. Texts under 200 bytes
    stay whole. Other columns are not read.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.col(key).alias("key"), body.alias("text"), F.sha2(body, 256).alias("digest"))

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data = [t.encode("utf-8", "surrogatepass") for t in batch["text"]]
            names = [passage_names(d).view(np.int64) for d in data]
            yield pd.DataFrame({"key": batch["key"], "digest": batch["digest"], "n_bytes": [len(d) for d in data], "names": names})

    kind = docs.schema[key].dataType.simpleString()
    rows = stored(texts.mapInPandas(name, f"key {kind}, digest string, n_bytes long, names array<long>"), "passage-names")

    # Equal texts are handled once, with a count.
    distinct = rows.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), F.first("names").alias("names"))
    distinct = stored(distinct.withColumn("_text", F.monotonically_increasing_id()), "distinct-texts")
    named = distinct.select("_text", F.when(F.col("copies") > 1, 2).otherwise(1).alias("copies"), F.explode("names").alias("name"))
    common = stored(named.groupBy("name").agg(F.sum("copies").alias("n")).where("n > 1").select("name"), "common-names")
    wanted = named.join(common, "name").groupBy("_text").agg(F.collect_set("name").alias("wanted"))
    wanted = stored(distinct.select("_text", "digest", "copies").join(wanted, "_text"), "texts-with-common-names")
    held = texts.join(wanted.select("digest"), "digest", "left_semi").groupBy("digest").agg(F.first("text").alias("text"))
    held = stored(held.join(wanted, "digest"), "repeating-texts")

    def cut_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for own, copies, text, names in zip(batch["_text"], batch["copies"], batch["text"], batch["wanted"]):
                found = list(blocks(text.encode("utf-8", "surrogatepass"), np.asarray(names).view(np.uint64)))
                if found:
                    name, start, content = zip(*found)
                    block = [hashlib.blake2b(c, digest_size=16).digest() for c in content]
                    name = np.array(name, dtype=np.uint64).view(np.int64)
                    yield pd.DataFrame({"_text": own, "copies": copies, "name": name, "start": start, "block": block, "content": content})

    cut = stored(held.mapInPandas(cut_blocks, "_text long, copies long, name long, start long, block binary, content binary"), "passage-blocks")
    contents = cut.groupBy("block").agg(F.sum("copies").alias("copies"), F.first("name").alias("name"), F.first("content").alias("content"))
    contents = stored(contents, "distinct-blocks")
    size = contents.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    shards = contents.withColumn("_shard", F.pmod(F.xxhash64("name"), F.lit(ceil(size / SHARD_BYTES) or 1)))
    parts = shards.groupBy("_shard").agg(F.ceil(F.sum(F.octet_length("content")) / PART_BYTES).cast("int").alias("_parts"))
    shards = shards.join(parts, "_shard").withColumn("_part", F.pmod(F.xxhash64("block"), F.col("_parts")).cast("int"))
    pairs = shards.withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    pairs = pairs.select("_shard", F.least("_part", "_with").alias("_i"), F.greatest("_part", "_with").alias("_j"), "_part", "block", "copies", "content")
    found = pairs.groupBy("_shard", "_i", "_j").applyInPandas(_compare_parts, "block binary, first long, last long")
    found = stored(found, "repeated-passages")

    # A run of passage starts covers the bytes up to the end of its last passage.
    spans = cut.select("_text", "start", "block").join(found, "block")
    spans = spans.groupBy("_text").agg(F.collect_list(F.col("start") + F.col("first")).alias("firsts"), F.collect_list(F.col("start") + F.col("last") + WIDTH - 1).alias("ends"))

    def cut_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            left = [_cut(t.encode("utf-8", "surrogatepass"), a, b) for t, a, b in zip(batch["text"], batch["firsts"], batch["ends"])]
            left = pd.DataFrame(left, columns=["n_removed", "removed", "kept_sha256"])
            yield left.assign(digest=batch["digest"].to_numpy())

    changed = held.select("_text", "digest", "text").join(spans, "_text").drop("_text")
    changed = stored(changed.mapInPandas(cut_texts, f"n_removed long, removed {SPANS}, kept_sha256 string, digest string"), "cut-texts")
    return rows.join(changed, "digest", "left").select(
        F.col("key").alias(key),
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce(F.array_size("removed"), F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("kept_sha256", "digest").alias("kept_sha256"),
        F.coalesce("removed", F.array().cast(SPANS)).alias("removed"),
    )
