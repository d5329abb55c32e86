"""Empty warehouse tables, label spellings, and CSV lines uploaded as documents."""

from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.operators.coerce import coerce_documents, well_formed
from tallyhouse.plans.checks import label_variants
from tallyhouse.plans.warehouse import create_tables
from tallyhouse.schemas import SALES_FIELDS, TABLES
from tallyhouse.sources.documents import csv_to_documents, read_document_lines
from tallyhouse.sources.tables import TableStore
from tests.conftest import data_dir


def test_missing_tables_are_created_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "warehouse"))
    create_tables(store, ["raw", "fact_sales"])
    paths = store.paths("raw")
    create_tables(store, ["raw", "fact_sales"])
    assert store.paths("raw") == paths and len(paths) == 1
    assert spark.read.parquet(*paths).dtypes == [(f.name, f.dataType.simpleString()) for f in TABLES["raw"]]
    layout = jobs.create_warehouse_tables(spark, data_dir("sf0.001")).collect()
    assert {r.table_name for r in layout if r.table_rows} == {"raw", "dim_payment_method"}
    assert [r.column_name for r in layout if r.table_name == "raw"] == SALES_FIELDS


def test_label_variants(spark):
    # Spellings made up for the test.
    composed, decomposed = "K\u00f6ln", "Ko\u0308ln"
    labels = [composed, composed, decomposed, " k\u00f6ln\t", "Koln", "Rome", None, "b", "B"]
    rows = spark.createDataFrame([(x,) for x in labels], "city string")
    got = {(r.spelling, r.preferred, r["rows"]) for r in label_variants(rows, ["city"]).collect()}
    assert got == {(composed, composed, 2), (decomposed, composed, 1), (" k\u00f6ln\t", composed, 1), ("b", "B", 1), ("B", "B", 1)}


def test_csv_lines_survive_as_documents(spark, tmp_path):
    # Corrupted cells made up for the test.
    good = dict.fromkeys(SALES_FIELDS, "1") | {"purchase_date": "2025-11-28", "city": 'a "b" \\ ,\n é ', "discount_pct": "10.9"}
    odd = good | {"original_price": "+007.50", "final_price": ".5", "purchase_amount": None, "gender": None}
    junk = good | {"quantity": "two"}
    lines = spark.createDataFrame([tuple(r[f] for f in SALES_FIELDS) for r in (good, good, odd, junk)], ", ".join(f"{f} string" for f in SALES_FIELDS))
    csv_to_documents(lines, str(tmp_path / "documents"))
    documents = read_document_lines(spark, str(tmp_path / "documents"))
    assert documents.count() == documents.select("doc_oid").where("length(doc_oid) = 24").distinct().count() == 4
    got = well_formed(coerce_documents(documents)).orderBy(F.col("original_price")).collect()
    assert [r.original_price for r in got] == [1, 1, Decimal("7.5")]
    assert {r.city for r in got} == {good["city"]} and {r.discount_pct for r in got} == {10}
    assert got[2].final_price == Decimal("0.5") and got[2].purchase_amount is None and got[2].gender is None
