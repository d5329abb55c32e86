"""Building small source tables inside tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json

from tallyhouse.schemas import DROP_ROWS, DOC_ROWS, SALES_FIELDS


def drop_rows_from_csv(spark, text: str, object_key: str, landed_at: dt.datetime):
    """drop_rows for one CSV object given as text (header line first)."""
    reader = csv.reader(io.StringIO(text.strip() + "\n"))
    next(reader)
    rows = []
    for i, cells in enumerate(reader, start=1):
        cells = [c if c != "" else None for c in cells]
        rows.append((object_key, i, landed_at, *cells))
    return spark.createDataFrame(rows, DROP_ROWS)


def doc_rows_from_dicts(spark, docs: list[tuple[str, dt.datetime, dict]]):
    return spark.createDataFrame([(oid, at, json.dumps(body)) for oid, at, body in docs], DOC_ROWS)


def sales_dict(line: str) -> dict:
    cells = next(csv.reader(io.StringIO(line)))
    return dict(zip(SALES_FIELDS, cells))
