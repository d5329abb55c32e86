"""Whole-warehouse runs: one pass from sources to marts, and resumable CSV loads."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import global_row_number
from tallyhouse.plans.ingest import ingest, record_consumed, release, utc_now
from tallyhouse.plans.marts import refresh_marts
from tallyhouse.plans.star import load_star
from tallyhouse.sources.csv_drop import unconsumed_objects
from tallyhouse.sources.tables import TableStore

# Tables a full run writes, in report order.
WRITTEN_TABLES = [
    "raw",
    "rejected",
    "load_ledger",
    "dim_customer",
    "dim_product",
    "dim_payment_method",
    "fact_sales",
    "sales_performance",
    "customer_profile",
    "discount_effectiveness",
]


def full_run(store: TableStore, drop_rows: DataFrame | None, doc_rows: DataFrame | None, load_time: dt.datetime | None = None) -> None:
    """Ingest, validate and purge; load the star schema; refresh the three marts; record
    what was loaded.

    Running it again on its own output changes no table: loaded objects and documents
    are in the ledgers, and every write is idempotent by key.
    """
    at = load_time or utc_now()
    batch = ingest(store, drop_rows=drop_rows, doc_rows=doc_rows, validate=True, load_time=at, record=False)
    release(batch.csv, batch.docs)
    load_star(store, report=False)
    refresh_marts(store)
    record_consumed(store, batch, at)


def table_counts(store: TableStore, tables: list[str] = WRITTEN_TABLES) -> DataFrame:
    """Row count of each table, one row per table."""
    parts = [
        store.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def load_csv_objects(store: TableStore, drop_rows: DataFrame, objects_per_load: int | None = None, validate: bool = False) -> Iterator[int]:
    """Load the unloaded CSV objects in object-key order, ``objects_per_load`` at a time (all
    at once when None), and yield the number of each load once it is done. Each writes raw (a
    plain load of some objects writes only their transactions), then its objects in the
    ledger. A caller may stop between loads, and a load may fail: the next call takes up what
    the ledger does not list, and loading an object again changes nothing."""
    pending = unconsumed_objects(drop_rows, store.read("load_ledger")).select("object_key")
    if objects_per_load is None:
        if not pending.isEmpty():
            ingest(store, drop_rows=drop_rows, validate=validate)
            yield 1
        return
    numbered = global_row_number(pending, [F.col("object_key")], "_number")
    numbered = numbered.select("object_key", F.ceil(F.col("_number") / objects_per_load).alias("_load"))
    loads = numbered.agg(F.max("_load")).first()[0] or 0
    for load in range(1, loads + 1):
        keys = numbered.where(F.col("_load") == load).select("object_key")
        ingest(store, drop_rows=drop_rows.join(keys, "object_key", "left_semi"), validate=validate, rewrite=False)
        yield load


def create_tables(store: TableStore, names: list[str]) -> None:
    """Create those of the named tables that don't exist, empty and with their fixed
    columns, so that other programs can read them before any load."""
    for name in names:
        if not store.paths(name):
            store.replace(name, store.read(name))


def table_layout(store: TableStore, names: list[str]) -> DataFrame:
    """One row per column of the named tables as stored, with the table's row count."""
    layouts = []
    for name in names:
        stored = store.spark.read.parquet(*store.paths(name))
        columns = [
            F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.lit(kind).alias("column_type"))
            for i, (c, kind) in enumerate(stored.dtypes, start=1)
        ]
        counted = stored.agg(F.count(F.lit(1)).alias("table_rows"))
        layouts.append(counted.select(F.lit(name).alias("table_name"), F.explode(F.array(*columns)).alias("_c"), "table_rows"))
    return reduce(DataFrame.unionByName, layouts).select("table_name", "_c.*", "table_rows")
