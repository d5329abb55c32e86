"""Warehouse jobs over a folder of source tables.

Each job takes a Spark session and the folder holding the source tables (one Parquet
file per table: drop_rows, doc_rows, raw_txn, rejected_txn, dim_customer, dim_product,
dim_payment_method, fact_sales, load_ledger) and returns a DataFrame. Jobs that write
do so into a fresh warehouse folder (see :mod:`tallyhouse.session`) seeded with the
given tables, which are never modified, and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.scalars import amount_gap, discount_type, utc_day, weekday_name, whole_units
from tallyhouse.operators.coerce import coerce_csv_lines, coerce_documents, malformed, well_formed
from tallyhouse.operators.quality import (
    category_conflicts,
    classify_rejects,
    dimension_drift,
    fact_raw_divergence,
    purge_rejected,
    unloadable_rows,
)
from tallyhouse.plans import checks, marts, reports, star
from tallyhouse.plans.audit import audited_ingest, fact_differences
from tallyhouse.plans.ingest import Batch, ingest
from tallyhouse.plans.replay import replay_daily
from tallyhouse.plans.restatement import restate
from tallyhouse.plans.warehouse import create_tables, full_run, table_counts, table_layout
from tallyhouse.schemas import CUSTOMER_ATTRIBUTES, SALES_FIELDS
from tallyhouse.session import new_run_folder
from tallyhouse.sources.csv_drop import csv_lines, unconsumed_objects
from tallyhouse.sources.documents import csv_to_documents, read_document_export, read_document_lines
from tallyhouse.sources.export import csv_file_report, write_csv_chunks
from tallyhouse.sources.tables import TableStore, read_source, seeds_from_folder


def _src(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_source(spark, folder, name)


def warehouse_from(spark: SparkSession, folder: str, label: str) -> TableStore:
    """A fresh warehouse whose tables start as the folder's source tables."""
    return TableStore(spark, new_run_folder(spark, label), seeds_from_folder(folder))


def _star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {n: _src(spark, folder, n) for n in ("fact_sales", "dim_customer", "dim_product", "dim_payment_method")}


# --- sources and coercion -------------------------------------------------------------


def read_document_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """The document collection with the 18 sales fields as text."""
    return read_document_export(_src(spark, folder, "doc_rows"))


def normalize_csv_rows(spark: SparkSession, folder: str) -> DataFrame:
    """CSV lines coerced to the raw schema; lines that cannot be coerced are left out."""
    lines = csv_lines(_src(spark, folder, "drop_rows")).drop("landed_at")
    return well_formed(coerce_csv_lines(lines))


def normalize_document_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Documents coerced to the raw schema (whole-number fields truncated); documents
    that cannot be coerced are left out."""
    docs = _src(spark, folder, "doc_rows").select("doc_oid", "exported_at", "body")
    return well_formed(coerce_documents(docs)).select("doc_oid", *SALES_FIELDS)


def malformed_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """CSV lines and documents that cannot be coerced, with their first bad field."""
    batch = Batch(
        csv=coerce_csv_lines(csv_lines(_src(spark, folder, "drop_rows")).drop("landed_at")),
        docs=coerce_documents(_src(spark, folder, "doc_rows").select("doc_oid", "exported_at", "body")),
    )
    return batch.set_aside()


def unconsumed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """CSV objects not yet recorded in the load ledger, with their line counts."""
    return unconsumed_objects(_src(spark, folder, "drop_rows"), _src(spark, folder, "load_ledger"))


# --- raw loads -------------------------------------------------------------------------


def csv_drop_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the unloaded CSV objects into raw (no validation); returns the new raw."""
    store = warehouse_from(spark, folder, "csv-drop-ingest")
    ingest(store, drop_rows=_src(spark, folder, "drop_rows"), validate=False)
    return store.read("raw")


def document_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the exported documents into raw (no validation); returns the new raw."""
    store = warehouse_from(spark, folder, "document-ingest")
    ingest(store, doc_rows=_src(spark, folder, "doc_rows"), validate=False)
    return store.read("raw")


def _validated_batch(spark: SparkSession, folder: str, label: str, load_time: dt.datetime | None = None) -> TableStore:
    store = warehouse_from(spark, folder, label)
    ingest(store, drop_rows=_src(spark, folder, "drop_rows"), doc_rows=_src(spark, folder, "doc_rows"), load_time=load_time)
    return store


def raw_ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Load CSV objects then documents into raw, quarantine rule breakers and purge
    every rejected id; returns the new raw table."""
    return _validated_batch(spark, folder, "raw-ingest").read("raw")


def quarantine_append(spark: SparkSession, folder: str, load_time: dt.datetime | None = None) -> DataFrame:
    """The rejected table after a validated batch load: old rows plus first rejections, dated
    ``load_time`` (UTC; by default now)."""
    return _validated_batch(spark, folder, "quarantine", load_time).read("rejected")


def purge_rejected_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw without any row whose id was ever rejected; written as the new raw table."""
    store = warehouse_from(spark, folder, "purge")
    store.replace("raw", purge_rejected(store.read("raw"), store.read("rejected")), sort_by=["transaction_id"])
    return store.read("raw")


def ingest_load_log(spark: SparkSession, folder: str) -> DataFrame:
    """What a batch load logs: rows read, set aside and upserted per CSV object and for the
    documents."""
    return _validated_batch(spark, folder, "load-log").read("load_log").drop("loaded_at")


# --- validation and quality ----------------------------------------------------------------


def classify_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Coerced CSV lines that break a rule, with the first rule they break."""
    return classify_rejects(normalize_csv_rows(spark, folder)).select(
        "object_key", "line_no", "transaction_id", "rejection_reason"
    )


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule breaks per reason over coerced CSV lines and documents, each on its own."""
    rows = normalize_csv_rows(spark, folder).select(*SALES_FIELDS).unionByName(
        normalize_document_rows(spark, folder).select(*SALES_FIELDS)
    )
    return reports.reason_counts(rows)


def redelivery_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids delivered more than once or already stored, with their distinct versions."""
    batch = normalize_csv_rows(spark, folder).select(*SALES_FIELDS).unionByName(
        normalize_document_rows(spark, folder).select(*SALES_FIELDS)
    )
    stored = _src(spark, folder, "raw_txn").select(*SALES_FIELDS).unionByName(
        _src(spark, folder, "rejected_txn").select(*SALES_FIELDS)
    )
    return checks.redelivery_conflicts(batch, stored)


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate and NULL keys in the warehouse tables."""
    s = _star(spark, folder)
    return checks.warehouse_key_violations(
        _src(spark, folder, "raw_txn"),
        _src(spark, folder, "rejected_txn"),
        s["dim_customer"],
        s["dim_product"],
        s["dim_payment_method"],
        s["fact_sales"],
    )


def fact_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Facts whose customer, product or payment method has no dimension row."""
    s = _star(spark, folder)
    return checks.fact_orphans(s["fact_sales"], s["dim_customer"], s["dim_product"], s["dim_payment_method"])


def dimension_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose customer attributes differ from the customer dimension."""
    return dimension_drift(_src(spark, folder, "raw_txn"), _src(spark, folder, "dim_customer"))


def product_category_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose category differs from the product dimension's."""
    return category_conflicts(_src(spark, folder, "raw_txn"), _src(spark, folder, "dim_product"))


def unloadable_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows the fact load cannot use, with the reason."""
    return unloadable_rows(_src(spark, folder, "raw_txn"))


def fact_raw_divergence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Facts that differ from their current raw row or whose raw row is gone."""
    return fact_raw_divergence(
        _src(spark, folder, "fact_sales"), _src(spark, folder, "raw_txn"), _src(spark, folder, "rejected_txn")
    )


def rejection_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows per day and reason."""
    return reports.rejection_trend(_src(spark, folder, "rejected_txn"))


def warehouse_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse invariants with their offending row counts."""
    s = _star(spark, folder)
    return checks.reconciliation(
        _src(spark, folder, "raw_txn"),
        _src(spark, folder, "rejected_txn"),
        s["fact_sales"],
        s["dim_customer"],
        s["dim_product"],
        s["dim_payment_method"],
    )


# --- star schema -----------------------------------------------------------------------------


def _load_dimension(spark: SparkSession, folder: str, name: str, make) -> DataFrame:
    store = warehouse_from(spark, folder, name.replace("_", "-"))
    added = make(store.read("raw"), store.read(name))
    store.append(name, added)
    return store.read(name)


def load_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension with customers new in raw appended."""
    return _load_dimension(spark, folder, "dim_customer", star.new_customers)


def load_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension with products new in raw appended."""
    return _load_dimension(spark, folder, "dim_product", star.new_products)


def load_dim_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    """The payment dimension with new payment names appended under new ids."""
    return _load_dimension(spark, folder, "dim_payment_method", star.new_payment_methods)


def load_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table with raw transactions not yet loaded appended (dimensions are
    loaded first so every new fact has its dimension rows)."""
    store = warehouse_from(spark, folder, "load-facts")
    star.load_star(store)
    return store.read("fact_sales")


def dds_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load dimensions then facts from raw; rows added and total per table."""
    store = warehouse_from(spark, folder, "dds-load")
    return star.report_frame(spark, star.load_star(store))


# --- marts ---------------------------------------------------------------------------------------


def _refreshed(spark: SparkSession, folder: str, name: str, compute) -> DataFrame:
    store = warehouse_from(spark, folder, name.replace("_", "-"))
    store.replace(name, compute(store), sort_by=marts.MART_KEYS[name])
    return store.read(name)


def sales_performance_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue, mean sale, transactions and distinct customers per category."""
    return _refreshed(
        spark, folder, "sales_performance", lambda s: marts.sales_performance(s.read("fact_sales"), s.read("dim_product"))
    )


def customer_profile_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: spend, whole items, favourite category and weekday."""
    return _refreshed(
        spark, folder, "customer_profile", lambda s: marts.customer_profile(s.read("fact_sales"), s.read("dim_product"))
    )


def discount_effectiveness_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Units, revenue and transactions for discounted versus undiscounted sales."""
    return _refreshed(
        spark, folder, "discount_effectiveness", lambda s: marts.discount_effectiveness(s.read("fact_sales"))
    )


def approx_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per day and category."""
    s = _star(spark, folder)
    return marts.approx_unique_customers(s["fact_sales"], s["dim_product"])


def scalar_expressions(spark: SparkSession, folder: str) -> DataFrame:
    """Per fact: discount class, amount gap, UTC weekday, UTC day and whole units."""
    fact = _src(spark, folder, "fact_sales")
    return fact.select(
        "transaction_id",
        discount_type(F.col("discount_pct")).alias("discount_type"),
        amount_gap(F.col("purchase_amount"), F.col("final_price"), F.col("quantity")).alias("amount_gap"),
        weekday_name(F.col("purchase_date")).alias("weekday"),
        utc_day(F.col("purchase_date")).alias("purchase_day"),
        whole_units(F.col("quantity")).alias("whole_units"),
    )


# --- business reports --------------------------------------------------------------------------


def revenue_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return reports.revenue_by_segment(s["fact_sales"], s["dim_customer"])


def spend_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return reports.spend_by_age_group(s["fact_sales"], s["dim_customer"])


def popular_categories(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return reports.popular_categories(s["fact_sales"], s["dim_product"])


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return reports.revenue_by_category(s["fact_sales"], s["dim_product"])


def revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_trend(_src(spark, folder, "fact_sales"))


def average_order_value(spark: SparkSession, folder: str) -> DataFrame:
    return reports.average_order_value(_src(spark, folder, "fact_sales"))


def discount_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.discount_volume(_src(spark, folder, "fact_sales"))


def campaign_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    return reports.campaign_effectiveness(_src(spark, folder, "fact_sales"))


def discount_revenue_impact(spark: SparkSession, folder: str) -> DataFrame:
    return reports.discount_revenue_impact(_src(spark, folder, "fact_sales"))


# --- whole-warehouse runs and exports --------------------------------------------------------


def warehouse_full_run(spark: SparkSession, folder: str) -> DataFrame:
    """One pass from sources to marts; row count of every written table."""
    store = warehouse_from(spark, folder, "full-run")
    full_run(store, _src(spark, folder, "drop_rows"), _src(spark, folder, "doc_rows"))
    return table_counts(store)


def sequential_batch_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Sources replayed as daily batches through ingest and star load; final facts."""
    store = warehouse_from(spark, folder, "daily-replay")
    replay_daily(store, _src(spark, folder, "drop_rows"), _src(spark, folder, "doc_rows"))
    return store.read("fact_sales")


def csv_chunk_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write every sales line as CSV files of at most 2,000 lines; one row per file."""
    out = new_run_folder(spark, "csv-export") + "/files"
    write_csv_chunks(_src(spark, folder, "drop_rows"), out, rows_per_file=2000)
    return csv_file_report(spark, out)


def upload_csv_as_documents(spark: SparkSession, folder: str) -> DataFrame:
    """CSV sales lines written as documents, read back and coerced as documents are."""
    path = new_run_folder(spark, "document-upload")
    csv_to_documents(csv_lines(_src(spark, folder, "drop_rows")), path)
    return well_formed(coerce_documents(read_document_lines(spark, path))).select("doc_oid", *SALES_FIELDS)


# The tables that other programs read.
PUBLISHED_TABLES = [
    "raw",
    "rejected",
    "dim_customer",
    "dim_product",
    "dim_payment_method",
    "fact_sales",
    "sales_performance",
    "customer_profile",
    "discount_effectiveness",
]


def create_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """A warehouse that has only raw sales and payment methods gets its other tables,
    empty; returns every table's columns and row count."""
    seeds = {name: path for name, path in seeds_from_folder(folder).items() if name in ("raw", "dim_payment_method")}
    store = TableStore(spark, new_run_folder(spark, "new-warehouse"), seeds)
    create_tables(store, PUBLISHED_TABLES)
    return table_layout(store, PUBLISHED_TABLES)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Returning customers and their revenue by month of first purchase."""
    return reports.customer_retention(_src(spark, folder, "fact_sales"))


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Labels in raw, after a batch load, that are spelled in several ways."""
    raw = _validated_batch(spark, folder, "label-variants").read("raw")
    return checks.label_variants(raw, [*CUSTOMER_ATTRIBUTES, "product_category", "payment_method"])


def warehouse_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Star schema and marts rebuilt from raw; how the published daily sales change."""
    return restate(warehouse_from(spark, folder, "restatement"))


def delivery_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What a batch load made of every delivered CSV line and document."""
    store = warehouse_from(spark, folder, "delivery-outcomes")
    return audited_ingest(store, _src(spark, folder, "drop_rows"), _src(spark, folder, "doc_rows"))


def replay_equivalence(spark: SparkSession, folder: str) -> DataFrame:
    """Facts that a daily replay and one load of everything leave different, with the cause."""
    replay, single = (warehouse_from(spark, folder, label) for label in ("compared-replay", "compared-load"))
    drop_rows, doc_rows = _src(spark, folder, "drop_rows"), _src(spark, folder, "doc_rows")
    replay_daily(replay, drop_rows, doc_rows)
    ingest(single, drop_rows=drop_rows, doc_rows=doc_rows)
    star.load_star(single, report=False)
    return fact_differences(replay, single, ("replay", "single"))
