"""Loads that write only what they change leave the tables that whole loads would."""

import datetime as dt
import os
from tallyhouse.plans.ingest import  ingest
from tallyhouse.plans.warehouse import load_csv_objects
from tallyhouse.schemas import DROP_ROWS, SALES_FIELDS
from tallyhouse.session import new_run_folder
from tallyhouse.sources.tables import TableStore

SALE = dict.fromkeys(SALES_FIELDS, "1") | {"purchase_date": "2025-11-28", "discount_pct": "0"}


def _lines(day: int, *sales: dict) -> list[tuple]:
    at = dt.datetime(2025, 12, day, 9)
    return [(f"d{day}.csv", i, at, *[(SALE | sale)[f] for f in SALES_FIELDS]) for i, sale in enumerate(sales, start=1)]


# Sales made up for the test: T0 to T39 stay, A is corrected, B is rejected and sent again.
DAYS = [
    _lines(1, *[{"transaction_id": f"T{i}"} for i in range(40)], {"transaction_id": "A", "customer_id": "first"}, {"transaction_id": "B", "customer_id": "first"}),
    _lines(2, {"transaction_id": "A", "customer_id": "second", "city": "new"}, {"transaction_id": "B", "quantity": "-1"}),
    _lines(3, {"transaction_id": "B"}, {"transaction_id": "C"}),
]


def _store(spark) -> TableStore:
    return TableStore(spark, new_run_folder(spark, "merges"))


def _tables(store: TableStore) -> list:
    rejected = store.read("rejected").select("transaction_id", "customer_id", "rejection_reason")
    return [sorted(store.read("raw").collect(), key=str), sorted(rejected.collect(), key=str), store.read("load_ledger").select("object_key").count()]


def _loaded_in_turn(spark) -> list:
    store = _store(spark)
    for lines in DAYS:
        ingest(store, drop_rows=spark.createDataFrame(lines, DROP_ROWS))
    return _tables(store)


def _rows_written(store: TableStore) -> int:
    paths = [*store.paths("raw"), *store.paths("raw", "merge")]
    return sum(store.spark.read.parquet(path).count() for path in paths)


def test_plain_loads_in_turn_write_only_their_objects(spark):
    store, whole = _store(spark), _store(spark)
    rows = spark.createDataFrame(sum(DAYS, []), DROP_ROWS)
    assert list(load_csv_objects(store, rows, objects_per_load=1)) == [1, 2, 3]
    assert _rows_written(store) == 42 + 2 + 2
    ingest(whole, drop_rows=rows, validate=False)
    assert _tables(store) == _tables(whole)
