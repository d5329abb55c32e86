"""Allow and block lists for URLs, matched with one trie.

The trie's upper levels are host labels from the right (``org``, ``example``), its
lower levels the path's segments. A rule fits its host and all subdomains when the
URL's path starts with the rule's path. Of all fitting rules the longest one (host and
path together) decides; where the same rule is both allowed and blocked, it blocks.

The trie goes to every executor once, so URLs are judged where they are read, without
a shuffle; a host that owns a third of all pages changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.shared import fold_ascii

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str = "/"


class _Node:
    """Children by host label or path segment; ``paths`` leads from a host to its path
    levels; ``starts`` holds the rules that end here, by what the next segment must
    start with."""

    __slots__ = ("children", "paths", "starts")

    def __init__(self) -> None:
        self.children: dict[str, _Node] = {}
        self.paths: _Node | None = None
        self.starts: dict[str, tuple[int, str, str]] = {}


def build_trie(rules: Iterable[Rule], max_bytes: int = 64 << 20) -> _Node:
    """The trie of a rule list. A list of over ``max_bytes`` characters is refused, as it
    would not fit every executor."""
    root, size = _Node(), 0
    for verdict, host, path in rules:
        if verdict not in (ALLOW, BLOCK) or not host:
            raise ValueError(f"not a rule: {verdict!r} {host!r} {path!r}")
        size += len(host) + len(path)
        if size > max_bytes:
            raise ValueError(f"the rules exceed {max_bytes} characters")
        node = root
        for label in reversed(host.split(".")):
            node = node.children.setdefault(label, _Node())
        node.paths = node = node.paths or _Node()
        *segments, start = path.split("/")
        for segment in segments:
            node = node.children.setdefault(segment, _Node())
        rule = (len(host) + len(path), host + path, verdict)
        node.starts[start] = max(rule, node.starts.get(start, rule))
    return root


def longest_rule(trie: _Node, host: str, path: str) -> tuple[int, str, str] | None:
    """(length, rule, verdict) of the longest rule that fits, or None."""
    best, node, segments = None, trie, path.split("/")
    for label in reversed(host.split(".")):
        node = node.children.get(label)
        if node is None:
            break
        at = node.paths
        for i, segment in enumerate(segments):
            if at is None:
                break
            for start, rule in at.starts.items():
                if segment.startswith(start) and (best is None or rule > best):
                    best = rule
            # A rule's inner segment is followed by a slash, so the last one can't match it.
            at = at.children.get(segment) if i + 1 < len(segments) else None
    return best


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = ALLOW, key: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: the key, host, path, the rule that decided and the verdict.

    The host lies between the first ``://`` and the next ``/``, ``?``, ``#`` or the end
    (port and user name included), A-Z lower-cased; the path runs on to ``?``, ``#`` or
    the end. A NULL URL or one without ``://`` has neither. URLs that no rule fits get a
    NULL rule and the ``default`` verdict. Other columns of ``pages`` are not read.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = [longest_rule(trie.value, h, p) for h, p in zip(host, path)]
        return pd.DataFrame({"rule": [f and f[1] for f in found], "verdict": [f[2] if f else default for f in found]}, dtype=object)

    def part(n: int):
        return F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))

    parts = pages.select(F.col(key), fold_ascii(part(1)).alias("host"), part(2).alias("path"))
    return parts.withColumn("_found", judge("host", "path")).select(key, "host", "path", "_found.rule", "_found.verdict")
