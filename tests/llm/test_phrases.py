"""Phrase mining against plain Python. The texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from tallyhouse.llm import jobs, phrases
from tests.conftest import data_dir

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "lang string, text string, phrase string, n long"


def expected(rows, least=30, top=2000, covered=80):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(" ".join(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, count in counts.items():
        found, longer = {p: a for p, a in count.items() if a >= least and " " in p}, Counter()
        for phrase, a in found.items():
            words = phrase.split(" ")
            for n in range(2, len(words)):
                for i in range(len(words) - n + 1):
                    inner = " ".join(words[i : i + n])
                    longer[inner] = max(longer[inner], a)
        ranked = []
        for phrase, a in found.items():
            if 100 * longer[phrase] < covered * a:
                words = phrase.split(" ")
                cuts = [(count[" ".join(words[:k])], count[" ".join(words[k:])]) for k in range(1, len(words))]
                score, _, left, right = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
                ranked.append((-score, -a, phrase.encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], start=1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_phrases_of_every_language(spark):
    rng = random.Random(5)
    words = ["Ba", "ko", "mi", "é", "tur", "sel", "it's", "x-y"]
    rows = []
    for _ in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(rng.randrange(60)))
        rows.append((rng.choice(["en", "en", None, "", "und"]), text))
    rows += [("en", None), (None, None), ("xx", ""), ("en", "one two three four " * 4_000), ("en", "z " * 50)]
    rows += [("fr", "le pain de mie")] * 29 + [("es", "el pan de molde")] * 30
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(3)
    columns = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    got = phrases.collocations(docs)
    assert got.columns == columns
    assert sorted(map(tuple, got.collect())) == expected(rows)
    assert sorted(map(tuple, phrases.collocations(docs, least=3, top=5).collect())) == expected(rows, least=3, top=5)


def test_long_texts_are_counted_in_chunks(monkeypatch):
    text = ("one two, three Four five six\n\n" * 50 + "x" * 500 + " seven eight ") * 3
    whole = Counter()
    for size in (phrases.CHUNK_BYTES, 1_000, 7):
        monkeypatch.setattr(phrases, "CHUNK_BYTES", size)
        counted = Counter()
        for data, own in phrases._chunks([text.encode(), b"", b"nine ten"], 4):
            words = phrases.Words("en", data, own)
            for n, names, valid in words.names(4):
                counted.update((n, name) for name in names[valid].tolist())
        whole = whole or counted
        assert counted == whole and sum(whole.values()) > 1_900


def test_a_table_without_rows_gives_none(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_phrases_of_all_documents(spark):
    folder = data_dir("odd")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text").collect()
    assert sorted(map(tuple, jobs.document_phrases(spark, folder).collect())) == expected(map(tuple, rows))
