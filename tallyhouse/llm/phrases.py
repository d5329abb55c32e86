"""Finding phrases whose words keep company: collocations, by dynamic itemset counting.

The texts are dealt to a few shards, which are scanned in turn, over and over. All
lengths are counted in the same scans: a phrase is counted from the scan after both its
parts, without the last word and without the first, have reached the threshold, and for
one full cycle. Counting so begins long before the shorter phrases are finished.

In a scan, two bitmaps of bounded size say which phrases have reached the threshold and
which did so within the last cycle. They may let a phrase through too early or too long.
That does no harm: a phrase that reaches the threshold has one cycle in which every
occurrence is counted, and the sum over one cycle says so.

Most phrases that are counted turn out to be rare. So the scans count short hashes, packed
by the thousand; two phrases may share one. A last scan counts the phrases found by their
words, which settles that and gives exact numbers.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.shared import HashFilter, stored, stored_for_now
from tallyhouse.llm.shingles import hash_runs, mix

SHARDS = 3
CHUNK_BYTES = 1 << 22
NAMES_AT_ONCE = 1 << 21
RANKING_PARTS = 64

# Names are counted in buckets, one for this much text: a few million names.
LEAST_BUCKET_BITS = 5
BUCKET_BYTES = 1 << 24

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
_BLANK = np.isin(np.arange(256), list(b"\x20\x09"))
_PIECE_END = np.isin(np.arange(256), list(b".,;:!?\x0a\x0b\x0c\x0d"))
_GAP = re.compile(rb"[\x20\x09-\x0d.,;:!?]")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _chunks(texts: list[bytes], most_words: int) -> Iterator[tuple[bytes, int]]:
    """Whole texts in chunks of about ``CHUNK_BYTES``, and how many of the bytes may begin a
    phrase. A long text is cut between words; the phrases there end in the next words."""
    more = re.compile(rb"(?:[\x20\x09-\x0d.,;:!?]+[^\x20\x09-\x0d.,;:!?]+){0,%d}" % (most_words - 1))
    held, size = [], 0
    for text in texts:
        at = 0
        while len(text) - at > CHUNK_BYTES and (cut := _GAP.search(text, at + CHUNK_BYTES)):
            yield text[at : more.match(text, cut.start()).end()], cut.start() - at
            at = cut.start()
        held.append(text[at:])
        size += len(text) - at + 1
        if size >= CHUNK_BYTES:
            yield b"\n".join(held), size
            held, size = [], 0
    if held:
        yield b"\n".join(held), size


class Words:
    """The words of a chunk of text in one language."""

    def __init__(self, lang: str, data: bytes, own: int) -> None:
        self.codes = _LOWER[np.frombuffer(data, dtype=np.uint8)]
        ends = _PIECE_END[self.codes]
        self.inner = ~(ends | _BLANK[self.codes])
        self.words, starts, self.lengths = hash_runs(self.codes, self.inner)
        self.piece = np.cumsum(ends, dtype=np.int32)[starts]
        self.begin = int(np.searchsorted(starts, own))
        self.seed = np.uint64(int.from_bytes(hashlib.blake2b(lang.encode("utf-8", "surrogatepass"), digest_size=8).digest()))

    def names(self, most_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For 1, 2, ... words: the phrase that begins at each word, and whether it is one."""
        total = np.zeros_like(self.words)
        for n in range(1, min(most_words, len(self.words)) + 1):
            total = total[: len(self.words) - n + 1] * _MULTIPLIER + self.words[n - 1 :]
            whole = self.piece[: len(total)] == self.piece[n - 1 :]
            whole[self.begin :] = False
            yield n, mix(total ^ self.seed), whole

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """The words with one space between them, and where each begins."""
        offsets = np.concatenate(([0], np.cumsum(self.lengths + 1)))
        text = np.full(offsets[-1], ord(" "), dtype=np.uint8)
        text[np.arange(self.lengths.sum()) + np.repeat(np.arange(len(self.words)), self.lengths)] = self.codes[self.inner]
        return text.tobytes(), offsets


def _words(batches: Iterator[pa.RecordBatch], most_words: int) -> Iterator[tuple[str, Words]]:
    for batch in batches:
        by_lang: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            by_lang.setdefault(lang, []).append(text)
        for lang, texts in by_lang.items():
            for data, own in _chunks(texts, most_words):
                yield lang, Words(lang, data, own)


def _count_type(least: int) -> type:
    return np.uint32 if least > 255 else np.uint8


class Scan:
    """Counts the names of the phrases that are due in one scan, up to ``least``. A name is
    the first bits of a hash: those of a bucket and 32 more."""

    def __init__(self, most_words: int, least: int, bits: int, singles: bool, reached: HashFilter | None, recent: HashFilter | None) -> None:
        self.most_words, self.least, self.shift = most_words, least, np.uint64(32 - bits)
        self.singles, self.reached, self.recent = singles, reached, recent

    def due(self, words: Words) -> Iterator[tuple[int, np.ndarray]]:
        shorter = None
        for n, name, whole in words.names(self.most_words):
            name = name >> self.shift
            if n == 1:
                if self.singles:
                    yield n, name[whole]
            elif self.reached is None:
                return
            else:
                known, fresh = self.reached.passes(shorter), self.recent.passes(shorter)
                yield n, name[whole & known[:-1] & known[1:] & (fresh[:-1] | fresh[1:])]
            shorter = name

    def packed(self, n: int, held: list[np.ndarray]) -> pa.RecordBatch:
        names, counts = np.unique(np.concatenate(held), return_counts=True)
        counts = np.minimum(counts, self.least).astype(_count_type(self.least))
        buckets = names >> np.uint64(32)
        cuts = np.flatnonzero(np.diff(buckets)) + 1
        columns = [np.split(names.astype(np.uint32), cuts), np.split(counts, cuts)]
        buckets = buckets[np.concatenate(([0], cuts))].astype(np.int32)
        packed = [pa.array([x.tobytes() for x in column], pa.binary()) for column in columns]
        return pa.RecordBatch.from_arrays([pa.array([n] * len(buckets), pa.int32()), pa.array(buckets), *packed], ["words", "bucket", "names", "counts"])

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {}
        for _, words in _words(batches, self.most_words):
            for n, names in self.due(words):
                held.setdefault(n, []).append(names)
                if sum(map(len, held[n])) >= NAMES_AT_ONCE:
                    yield self.packed(n, held.pop(n))
        for n, names in held.items():
            if sum(map(len, names)):
                yield self.packed(n, names)


def _frequent(least: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Finds the names of one bucket that reach ``least`` in all packs together."""

    def merge(packs: pd.DataFrame) -> pd.DataFrame:
        names = np.frombuffer(b"".join(packs["names"]), dtype=np.uint32)
        counts = np.frombuffer(b"".join(packs["counts"]), dtype=_count_type(least))
        order = np.argsort(names, kind="stable")
        names, counts = names[order], counts[order].astype(np.int64)
        firsts = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1])))
        found = names[firsts[np.add.reduceat(counts, firsts) >= least]]
        return pd.DataFrame({"words": packs["words"].iloc[0], "name": (int(packs["bucket"].iloc[0]) << 32) + found.astype(np.int64)})

    return merge


class Recount:
    """Counts phrases by their words if their names are among ``frequent``."""

    def __init__(self, most_words: int, bits: int, frequent: HashFilter) -> None:
        self.most_words, self.shift, self.frequent = most_words, np.uint64(32 - bits), frequent

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _words(batches, self.most_words):
            text, offsets = words.spaced()
            found = [(0, [b""], [words.begin])]
            for n, name, whole in words.names(self.most_words):
                at = np.flatnonzero(whole & self.frequent.passes(name >> self.shift))
                _, first, counts = np.unique(name[at], return_index=True, return_counts=True)
                at = at[first]
                found.append((n, [text[a:b] for a, b in zip(offsets[at].tolist(), (offsets[at + n] - 1).tolist())], counts))
            for n, phrases, counts in found:
                columns = [pa.array([lang] * len(phrases), pa.string()), pa.array([n] * len(phrases), pa.int32())]
                columns += [pa.array(phrases, pa.binary()), pa.array(counts, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "words", "phrase", "n"])


def frequent_phrases(docs: DataFrame, least: int = 30, most_words: int = 4, lang: str = "lang", text: str = "text") -> DataFrame:
    """(lang, words, phrase, n) for every phrase of up to ``most_words`` words that occurs at
    least ``least`` times in its language; a row with 0 words has the number of all words.

    A-Z are lower-cased. Phrases don't cross ``.,;:!?`` or line ends; their words, which blanks
    and tabs part, are joined by one space. Overlapping occurrences all count. A NULL language
    is ``und``; NULL and empty texts hold nothing. Other columns are not read.
    """
    texts = docs.where(F.col(text).isNotNull()).select(
        F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text")
    )
    with ExitStack() as made:
        # Rows are dealt in turn, so that copies of a text don't crowd one shard.
        dealt = made.enter_context(stored_for_now(texts.withColumn("_shard", F.monotonically_increasing_id() % SHARDS), "text-shards", "_shard"))
        size = dealt.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        bits = max(LEAST_BUCKET_BITS, (size // BUCKET_BYTES).bit_length())

        cycle: list[tuple[ExitStack, DataFrame]] = []
        reached = recent = found = None
        step = 0
        while step < SHARDS or recent is not None:
            scan = Scan(most_words, least, bits, step < SHARDS, reached, recent)
            packs = dealt.where(F.col("_shard") == step % SHARDS).select("lang", "text")
            packs = packs.mapInArrow(scan, "words int, bucket int, names binary, counts binary")
            own = made.enter_context(ExitStack())
            cycle.append((own, own.enter_context(stored_for_now(packs, "phrase-names"))))
            if len(cycle) > SHARDS:
                cycle.pop(0)[0].close()
            packs = reduce(DataFrame.unionByName, [names for _, names in cycle])
            now = packs.groupBy("words", "bucket").applyInPandas(_frequent(least), "words int, name long").withColumn("step", F.lit(step))
            now = made.enter_context(stored_for_now(now, "frequent-names"))
            found = now if found is None else found.unionByName(now)
            # A name counts as reached from the first scan that shows it.
            firsts = found.groupBy("words", "name").agg(F.min("step").alias("step"))
            fresh = firsts.where((F.col("step") > step - SHARDS) & (F.col("words") < most_words))
            reached, recent = HashFilter(firsts, "name"), None if fresh.isEmpty() else HashFilter(fresh, "name")
            step += 1
        counts = dealt.select("lang", "text").mapInArrow(Recount(most_words, bits, reached), "lang string, words int, phrase binary, n long")
        counts = counts.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0))
        return stored(counts.withColumn("phrase", F.col("phrase").cast("string")), "frequent-phrases")


def collocations(
    docs: DataFrame, least: int = 30, most_words: int = 4, covered: int = 80, top: int = 2000, lang: str = "lang", text: str = "text"
) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase found ``a`` times is cut in two where the parts, found ``l`` and ``r`` times, keep
    company least: ``score`` is the smallest of 2,000,000 * a / (l + r), rounded down, and of
    equal ones the first cut's. ``n`` is the number of words in the language. A phrase is left
    out if a longer frequent one holds it and has ``covered`` % of its occurrences. Ties in
    score go to the more frequent phrase, then by code point. See ``frequent_phrases`` for texts.
    """
    counts = frequent_phrases(docs, least, most_words, lang, text)
    phrases = counts.where("words >= 2").withColumnRenamed("n", "a")

    def part(first, size):
        return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")

    # Every cut looks up both its parts.
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    sides = F.array(
        F.struct(part(F.lit(1), F.col("cut")).alias("part"), F.lit(True).alias("left")),
        F.struct(part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("part"), F.lit(False).alias("left")),
    )
    sides = cuts.withColumn("_side", F.explode(sides)).select("lang", "phrase", "a", "cut", "_side.*")
    sides = sides.join(counts.select("lang", F.col("phrase").alias("part"), "n"), ["lang", "part"])
    scored = sides.groupBy("lang", "phrase", "a", "cut").agg(F.max(F.when(F.col("left"), F.col("n"))).alias("l"), F.max(F.when(~F.col("left"), F.col("n"))).alias("r"))
    scored = scored.withColumn("score", F.expr("cast(a as decimal(20)) * 2000000 div (l + r)"))
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("_least")).select("lang", "phrase", "a", "_least.*")

    within = phrases.where("words > 2").withColumn("_size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    within = within.withColumn("_first", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("_size") + 1)))
    within = within.select("lang", part(F.col("_first"), F.col("_size")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    kept = scored.join(within, ["lang", "phrase"], "left").where(F.coalesce(F.col("_longer"), F.lit(0)) * 100 < F.col("a") * covered)

    # First the best of many parts of a language, then the best of those.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parted = kept.withColumn("_part", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS)))
    best = parted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    words = counts.where("words = 0").select("lang", "n")
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
