"""Restatement, delivery audit, comparison of runs and the document stream, against plain
row-by-row versions. All sales here are made up for the tests."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.functions.parsing import parse_timestamp
from tallyhouse.session import new_run_folder
from tallyhouse.sources.documents import read_document_lines
from tallyhouse.sources.tables import TableStore
from tests.conftest import data_dir
from tests.helpers import drop_rows_from_csv, sales_dict

HEADER = (
    "transaction_id,customer_id,age_group,gender,city,customer_segment,product_id,product_category,original_price,"
    "discount_pct,final_price,quantity,purchase_amount,payment_method,purchase_date,purchase_hour,is_weekend,is_black_friday"
)


def line(txn, customer="C1", product="P1", quantity=1, method="Cash", hour=9, day="2025-11-03"):
    return f"{txn},{customer},18-25,Female,Lima,Regular,{product},Toys,10,0,10,{quantity},{10 * quantity},{method},{day},{hour},0,0"


def at(day, hour=12):
    return dt.datetime(2025, 11, day, hour, tzinfo=dt.timezone.utc)


def csv_object(spark, name, day, *lines):
    return drop_rows_from_csv(spark, "\n".join([HEADER, *lines]), name, at(day))


def document(oid, day, text, hour=12):
    body = sales_dict(text)
    for name in ("original_price", "discount_pct", "final_price", "quantity", "purchase_amount", "purchase_hour", "is_weekend", "is_black_friday"):
        body[name] = float(body[name])
    return oid, at(day, hour), body


def new_store(spark, label):
    return TableStore(spark, new_run_folder(spark, label))


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def test_delivery_audit_of_all_sources_keeps_its_laws(spark):
    folder = data_dir("odd")
    found = jobs.delivery_outcomes(spark, folder).cache()
    drop, docs = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("drop_rows", "doc_rows"))
    assert found.count() == found.select("source", "locator").distinct().count() == drop.select("object_key", "line_no").distinct().count() + docs.count()
    loaded = found.where("outcome = 'loaded'")
    assert loaded.count() == loaded.select("transaction_id").distinct().count()


@pytest.mark.parametrize(
    "text",
    ["2025-11-28T09:05-05:00", "2025-11-28T09:05:00-0500", "2025-11-28T09:05:00-05", "2025-11-28T14:05:00.0000000Z", "2025-11-28 14:05:00"],
)
def test_iso_date_times(spark, text):
    found = spark.createDataFrame([(text,)], "t string").select(F.unix_seconds(parse_timestamp(F.col("t")))).first()[0]
    assert found == dt.datetime(2025, 11, 28, 14, 5, tzinfo=dt.timezone.utc).timestamp()
    assert spark.range(1).select(parse_timestamp(F.lit("2025-11-28T09:05:00"))).first()[0] is None


def test_document_id_is_the_outer_one(spark, tmp_path):
    bodies = [{"store": {"_id": "inner"}, "_id": "a"}, {"store": {"_id": {"$oid": "x"}}, "_id": {"$oid": "b"}}]
    (tmp_path / "export.json").write_text("\n".join(map(json.dumps, bodies)))
    assert rows(read_document_lines(spark, os.fspath(tmp_path)), "doc_oid") == [("a",), ("b",)]
