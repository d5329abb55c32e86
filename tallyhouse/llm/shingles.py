"""Word shingles of texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

# Hashing takes about 50 times this much memory.
CHUNK_BYTES = 1 << 16
SEPARATORS = b"\x20\x09\x0a\x0b\x0c\x0d"
_SEPARATOR = re.compile(b"[" + SEPARATORS + b"]")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values over the whole value, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


# A random value for each byte, the same for A-Z and a-z.
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_BREAK = np.isin(np.arange(256), list(SEPARATORS))


def hash_runs(codes: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, length) of every run of bytes that are ``inner``, A-Z lower-cased."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inner, [False])).view(np.int8)))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), starts, lengths
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.multiply.accumulate(np.full(lengths.max(), _MULTIPLIER))
    sums = np.add.reduceat(_BYTES[codes[inner]] * powers[place], first)
    return mix(sums + lengths.astype(np.uint64)), starts, lengths


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(hash, start) of every word."""
    codes = np.frombuffer(data, dtype=np.uint8)
    return hash_runs(codes, ~_BREAK[codes])[:2]


def _chunks(texts: Sequence[str | None]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Whole texts in chunks of about ``CHUNK_BYTES``; long ones are cut between words."""
    index, parts, size = [], [], 0
    for i, text in enumerate(texts):
        data, at = (text or "").encode("utf-8", "surrogatepass"), 0
        while at == 0 or at < len(data):
            cut = _SEPARATOR.search(data, at + CHUNK_BYTES)
            end = cut.start() if cut else len(data)
            index.append(i)
            parts.append(data[at:end])
            size, at = size + end - at, max(end, 1)
            if size >= CHUNK_BYTES:
                yield index, parts
                index, parts, size = [], [], 0
    if parts:
        yield index, parts


def word_hashes(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """For each text the hashes of its words, A-Z lower-cased; none for None."""
    last, held = 0, []
    for index, parts in _chunks(texts):
        hashes, starts = _word_hashes(b" ".join(parts))
        begins = np.cumsum([0] + [len(p) + 1 for p in parts])
        cuts = np.searchsorted(starts, begins)
        for i, a, b in zip(index, cuts[:-1], cuts[1:]):
            if i != last:
                yield np.concatenate(held)
                last, held = i, []
            held.append(hashes[a:b])
    if held:
        yield np.concatenate(held)


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """The distinct shingles of ``n`` words, sorted. Fewer words make one shingle."""
    if not len(words):
        return words
    width = min(n, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total = total * _MULTIPLIER + words[i : len(words) - width + 1 + i]
    return np.unique(mix(total))
