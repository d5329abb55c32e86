"""Language identification with bit-sliced Bloom filters of character n-grams.

One table holds the filters of all languages: entry i has a bit for each language whose
filter has position i set. Looking up an n-gram's positions and combining them with AND
gives all languages that contain it at once. A text's n-grams are counted by language;
the counts are corrected for the share of foreign n-grams a filter lets through by
chance, and the largest decides.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.shared import stored

UNDETERMINED = "und"
N = 4
SLOT_BITS = 20
# Odd multipliers, one for each place of an n-gram.
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)
# Longer texts are cut; shorter ones are looked up together until they have so many characters.
CUT_CHARS = 1 << 20
CHUNK_CHARS = 1 << 17
# A text of so many n-grams needs half the score that a long one needs to count as known.
FEW_GRAMS = 30


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def grams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each n-gram, index of its text, whether each text has a letter).

    Texts are lower-cased and every run of other characters than letters counts as one
    space. Texts begin and end with a mark, so even a single letter has an n-gram.
    """
    texts = ["\0" + t.lower() + "\0\0" for t in texts]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    doc = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
    letter = _letters()[codes]
    has_letter = np.zeros(len(texts), dtype=bool)
    has_letter[doc[letter]] = True
    gap = ~letter & (codes != 0)
    keep = ~gap
    keep[1:] |= ~gap[:-1]
    codes = np.where(gap, np.uint32(1), codes)[keep].astype(np.uint64)
    doc = doc[keep]
    m = max(0, len(codes) - N + 1)
    mixed = np.zeros(m, dtype=np.uint64)
    for i in range(N):
        mixed += codes[i : i + m] * PLACES[i]
    mixed ^= mixed >> np.uint64(32)
    mixed *= PLACES[0]
    own = doc[:m] == doc[N - 1 : N - 1 + m]
    return mixed[own], doc[:m][own], has_letter


def _pieces(texts: Sequence[str]) -> Iterator[tuple[list[int], list[str]]]:
    """The whole texts in chunks of bounded size; long texts are cut, with an overlap."""
    index, parts, size = [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text) - N + 1), CUT_CHARS):
            part = text[at : at + CUT_CHARS + N - 1]
            index.append(i)
            parts.append(part)
            size += len(part)
            if size >= CHUNK_CHARS:
                yield index, parts
                index, parts, size = [], [], 0
    if parts:
        yield index, parts


def _slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    top = np.uint64(64 - SLOT_BITS)
    return hashes >> top, (hashes << np.uint64(SLOT_BITS)) >> top


@dataclass
class LanguageFilters:
    """``tables`` holds the filters of eight languages each."""

    languages: list[str]
    tables: list[np.ndarray]

    @staticmethod
    def build(members: dict[str, np.ndarray]) -> LanguageFilters:
        languages = sorted(members)
        tables = []
        for first in range(0, len(languages), 8):
            rows = np.zeros(1 << SLOT_BITS, dtype=np.uint8)
            for bit, language in enumerate(languages[first : first + 8]):
                for slots in _slots(members[language]):
                    rows[slots] |= np.uint8(1 << bit)
            tables.append(rows)
        return LanguageFilters(languages, tables)

    def chance(self) -> np.ndarray:
        """For each language, the share of foreign n-grams that pass its filter."""
        bits = [np.unpackbits(t[:, None], axis=1, bitorder="little").mean(axis=0) for t in self.tables]
        return np.concatenate([*bits, []])[: len(self.languages)] ** 2

    def shares(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(share of each text's n-grams in each language, number of its n-grams, whether
        it has a letter)."""
        texts = [t or "" for t in texts]
        hits = np.zeros((len(texts), 8 * len(self.tables)))
        total, letters = np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
        bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(float)
        for index, parts in _pieces(texts):
            hashes, doc, has_letter = grams(parts)
            n, index = len(parts), np.array(index)
            letters[index[has_letter]] = True
            np.add.at(total, index, np.bincount(doc, minlength=n))
            a, b = _slots(hashes)
            for k, rows in enumerate(self.tables):
                shared = np.bincount(doc.astype(np.int64) * 256 + (rows[a] & rows[b]), minlength=n * 256)
                np.add.at(hits, (index, slice(8 * k, 8 * k + 8)), shared.reshape(n, 256) @ bits)
        chance, total = self.chance(), np.maximum(total, 1)
        share = np.clip((hits[:, : len(self.languages)] / total[:, None] - chance) / np.maximum(1 - chance, 1e-9), 0, 1)
        return share, total, letters

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        share, _, letters = self.shares(texts)
        best = share.argmax(axis=1)
        names = [self.languages[b] if has else UNDETERMINED for b, has in zip(best, letters)]
        return names, np.where(letters, share[np.arange(len(texts)), best], 0.0)


def _sample(labelled: DataFrame, text: str, lang: str, max_texts: int) -> DataFrame:
    """(lang, text) of about ``max_texts`` rows a language, chosen by a hash of the text."""
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = labelled.where(F.col(lang).isNotNull()).groupBy(F.col(lang).alias("lang")).agg(F.count(F.lit(1)).alias("_n"))
    picked = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.lit(float(max_texts << 30)) / F.col("_n")
    return rows.join(F.broadcast(sizes), "lang").where(picked).select("lang", "text")


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", max_texts: int = 4000, min_share: float = 2e-5) -> LanguageFilters:
    """Filters learned from labelled rows; NULL labels and NULL texts teach nothing.

    Of each language about ``max_texts`` rows are used, chosen by a hash of the text. A
    language contains the n-grams that make up at least ``min_share`` of its sample, so
    1 / ``min_share`` at most, whatever the size of the table.
    """
    sample = _sample(labelled, text, lang, max_texts)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for _, parts in _pieces(list(texts)):
                    found, times = np.unique(grams(parts)[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": found.view(np.int64), "n": times})

    counts = stored(sample.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")), "language-grams")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("_total"))
    frequent = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= F.col("_total") * F.lit(min_share))
    members = frequent.select("lang", "gram").toPandas()
    return LanguageFilters.build({lang: own["gram"].to_numpy().view(np.uint64) for lang, own in members.groupby("lang")})


def identify_language(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of the text's n-grams that the
    language contains (0 to 1).

    Only the text is looked at, and all of it. A NULL or empty text, or one without a
    letter, is ``und`` with score 0, as is every text if no language was learned. Ties go
    to the language that sorts first. Columns of those two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict(list(texts))
        return pd.DataFrame({"lang_pred": names, "score": scores})

    found = docs.drop("lang_pred", "score").withColumn("_found", predict(text))
    return found.select("*", "_found.lang_pred", "_found.score").drop("_found")


def least_known_score(labelled: DataFrame, filters: LanguageFilters, text: str = "text", lang: str = "lang", max_texts: int = 1000) -> float:
    """The score that a long text in a language without a filter hardly ever reaches.

    Each language in turn plays the unknown one: its texts are scored by the filters of
    the others, and 99 % of them stay below the result. Two labels may stand for one
    language, so the result is at most 60 % of what texts usually score in their own.
    With a single language there is nothing to compare, and it is a third of that.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(filters)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = np.array(shared.value.languages)
        for batch in batches:
            share, _, letters = shared.value.shares(list(batch["text"]))
            own = names == batch["lang"].to_numpy()[:, None]
            scores = pd.DataFrame({"lang": batch["lang"], "own": (share * own).max(axis=1), "other": (share * ~own).max(axis=1)})
            # Texts that fit another language better are taken as labelled wrongly.
            yield scores[letters & (scores["own"] >= scores["other"]).to_numpy()]

    # Copies have equal scores and count once.
    scores = _sample(labelled, text, lang, max_texts).mapInPandas(score, "lang string, own double, other double").distinct()
    found = scores.groupBy("lang").agg(F.percentile_approx("own", 0.5).alias("own"), F.percentile_approx("other", 0.99).alias("other"))
    own, other = found.agg(F.min("own"), F.max("other")).first()
    if own is None:
        return 0.0
    return min(other, 0.6 * own) if len(filters.languages) > 1 else own / 3


def in_known_language(docs: DataFrame, filters: LanguageFilters, least: float, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has a letter and scores more than ``least`` in some
    language, unchanged. Scores of short texts vary more, so these need less."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        share, total, letters = shared.value.shares(list(texts))
        return pd.Series(letters & (share.max(axis=1, initial=0) > least * total / (total + FEW_GRAMS)))

    return docs.where(known(text))
