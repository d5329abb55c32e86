"""Removal of common lines against plain Python. The texts are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tallyhouse.llm import jobs
from tallyhouse.llm.common_lines import drop_common_lines
from tests.conftest import data_dir

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, kept string, _at long"


def expected(rows, least_documents=5, least_length=40):
    """(lines, dropped lines, kept text) of each (key, text)."""
    holders = defaultdict(set)

    def norm(line):
        return line.strip(" \t\n\v\f\r").translate(FOLD)

    for key, text in rows:
        for line in (text or "").split("\n"):
            holders[norm(line)].add((key is not None, key or 0, text))
    out = []
    for key, text in rows:
        lines = (text or "").split("\n")

        def common(line):
            found = holders[norm(line)]
            return len(norm(line)) >= least_length and len(found) >= least_documents and (key is not None, key or 0) != max(found)[:2]

        kept = [line for line in lines if not common(line)]
        out.append((key, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def ordered(rows):
    return sorted(map(tuple, rows), key=repr)


def test_common_lines_go_except_in_the_last_document(spark):
    rng = random.Random(3)
    notice, rare = "This Site uses made-up cookies of every kind. " * 2, "é" * 40
    lines = [notice, f"\t{notice.upper()} \r", rare, "short", "", "x" * 39, "x" * 40, " \t"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(1, 9)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, notice), (103, "\n" + notice + "\n"), (104, "\n".join([notice, "own"] * 5_000)), (None, notice)]
    rows += [rows[5], rows[5]]
    docs = spark.createDataFrame([(*r, "kept", 1) for r in rows], SCHEMA).repartition(4)
    assert ordered(drop_common_lines(docs).collect()) == ordered(expected(rows))
    assert ordered(drop_common_lines(docs, 2, 1).collect()) == ordered(expected(rows, 2, 1))


def test_a_table_without_rows_gives_none(spark):
    assert drop_common_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_digests_of_all_documents(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = [(k, n, dropped, hashlib.sha256(kept.encode()).hexdigest()) for k, n, dropped, kept in expected(list(map(tuple, docs)))]
    assert ordered(jobs.common_lines(spark, folder).collect()) == ordered(want)
