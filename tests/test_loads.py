"""Loads that stop and go on, what they log, and what a refused load reports."""

import datetime as dt
from itertools import islice

import pytest
from tallyhouse.plans.warehouse import load_csv_objects
from tallyhouse.schemas import SALES_FIELDS
from tallyhouse.session import new_run_folder
from tallyhouse.sources.tables import TableStore
from tests.helpers import drop_rows_from_csv

LINE = "{id},C1,26-35,F,Oslo,Regular,P1,Toys,10,0,10,{quantity},10,Cash,2025-11-03 10:00:00,10,0,0"


def csv_object(spark, name, *lines):
    text = "\n".join([",".join(SALES_FIELDS), *lines])
    return drop_rows_from_csv(spark, text, name, dt.datetime(2025, 11, 4))


@pytest.fixture
def drop(spark):
    # Sales made up for the test; the second object has a quantity that is no number.
    first = csv_object(spark, "in/a.csv", LINE.format(id="T1", quantity=1), LINE.format(id="T2", quantity=1))
    second = csv_object(spark, "in/b.csv", LINE.format(id="T1", quantity=2), LINE.format(id="T3", quantity="many"))
    return first.unionByName(second).unionByName(csv_object(spark, "in/c.csv", LINE.format(id="T1", quantity=3)))


def test_stopped_load_goes_on_and_logs_each_object_once(spark, drop):
    store = TableStore(spark, new_run_folder(spark, "stopped-load"))
    assert list(islice(load_csv_objects(store, drop, objects_per_load=1), 2)) == [1, 2]
    assert {r.transaction_id: int(r.quantity) for r in store.read("raw").collect()} == {"T1": 2, "T2": 1}
    assert list(load_csv_objects(store, drop, objects_per_load=2)) == [1]
    assert list(load_csv_objects(store, drop)) == []
    assert {r.transaction_id: int(r.quantity) for r in store.read("raw").collect()} == {"T1": 3, "T2": 1}
    logged = [tuple(r)[:5] for r in store.read("load_log").orderBy("name").collect()]
    assert logged == [("csv", "in/a.csv", 2, 0, 2), ("csv", "in/b.csv", 2, 1, 1), ("csv", "in/c.csv", 1, 0, 1)]
