"""Comparing a Spark result with DuckDB SQL over the same source tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

SOURCE_TABLES = [
    "drop_rows",
    "doc_rows",
    "raw_txn",
    "rejected_txn",
    "dim_customer",
    "dim_product",
    "dim_payment_method",
    "fact_sales",
    "load_ledger",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        path = os.path.join(folder, t + ".parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("t", v.astimezone(dt.timezone.utc))
    return ("v", v)


def _key(row):
    return tuple((x[0], str(x[1])) if x[1] is not None else ("", "") for x in row)


def _close(a, b) -> bool:
    if a[0] == "f" or b[0] == "f":
        if a[1] is None or b[1] is None:
            return a[1] is None and b[1] is None
        x, y = float(a[1]), float(b[1])
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return a[1] == b[1]


def assert_same_rows(spark_df, folder: str, sql: str) -> None:
    cols, expected = duckdb_rows(folder, sql)
    got_df = spark_df.select(*cols)
    got = [tuple(r) for r in got_df.collect()]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    norm_got = sorted(([_norm(v) for v in r] for r in got), key=_key)
    norm_exp = sorted(([_norm(v) for v in r] for r in expected), key=_key)
    for g, e in zip(norm_got, norm_exp):
        assert len(g) == len(e)
        for i, (a, b) in enumerate(zip(g, e)):
            assert _close(a, b), f"column {cols[i]}: {a[1]!r} != {b[1]!r}\n got row {g}\n want row {e}"
