"""Loading source batches into the raw table.

A batch is the CSV objects not yet in the load ledger plus the documents not yet in
the document ledger. Its rows are coerced (malformed ones set aside), upserted into
raw by transaction id in arrival order (stored rows, then CSV lines by object key and
line, then documents by export time and id), and, when validating, the merged rows
are screened by the validity rules: new failures go to the rejected table and every
id ever rejected is purged from raw.

Tables are written in the order rejected, raw, malformed, load log, ledgers, and every
step is idempotent by key, so a batch that stopped midway is simply run again. Only the
log may then list an object twice, once for each time it was loaded.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.operators.coerce import coerce_csv_lines, coerce_documents, malformed, well_formed
from tallyhouse.operators.keyed import arrival, upsert
from tallyhouse.operators.quality import new_rejects, purge_rejected, with_reason
from tallyhouse.schemas import SALES_FIELDS
from tallyhouse.sources.csv_drop import unconsumed_lines
from tallyhouse.sources.tables import REMOVED, TableStore

CSV_RANK = 1
DOCUMENT_RANK = 2


def utc_now() -> dt.datetime:
    """The current UTC time as a naive datetime (the warehouse's load-time form)."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def instant(at: dt.datetime) -> F.Column:
    return F.lit(at.replace(tzinfo=dt.timezone.utc)).cast(T.TimestampType())


@dataclass
class Batch:
    """Coerced source rows of one load, each with ``bad_field`` (NULL when usable)."""

    csv: DataFrame | None = None
    docs: DataFrame | None = None

    def arrivals(self, *extra: str) -> DataFrame | None:
        """Well-formed rows as raw columns and ``extra`` ones plus their ``_arrival`` order."""
        parts = []
        if self.csv is not None:
            parts.append(
                well_formed(self.csv).select(
                    *SALES_FIELDS, *extra, arrival(CSV_RANK, name=F.col("object_key"), line=F.col("line_no")).alias("_arrival")
                )
            )
        if self.docs is not None:
            parts.append(
                well_formed(self.docs).select(
                    *SALES_FIELDS, *extra, arrival(DOCUMENT_RANK, at=F.col("exported_at"), name=F.col("doc_oid")).alias("_arrival")
                )
            )
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def set_aside(self, *extra: str) -> DataFrame | None:
        """Malformed rows: source, locator, transaction id as given, first bad field and
        ``extra`` columns."""
        parts = []
        if self.csv is not None:
            parts.append(
                malformed(self.csv).select(
                    F.lit("csv").alias("source"),
                    F.concat_ws(":", F.col("object_key"), F.col("line_no").cast("string")).alias("locator"),
                    "transaction_id",
                    F.col("bad_field").alias("field"),
                    *extra,
                )
            )
        if self.docs is not None:
            parts.append(
                malformed(self.docs).select(
                    F.lit("doc").alias("source"),
                    F.col("doc_oid").alias("locator"),
                    "transaction_id",
                    F.col("bad_field").alias("field"),
                    *extra,
                )
            )
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def csv_batch(drop_rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Coerced lines of the CSV objects the ledger does not list."""
    return coerce_csv_lines(unconsumed_lines(drop_rows, ledger).drop("landed_at"))


def document_batch(doc_rows: DataFrame, doc_ledger: DataFrame | None = None) -> DataFrame:
    """Coerced documents not yet loaded."""
    docs = doc_rows.select("doc_oid", "exported_at", "body")
    if doc_ledger is not None:
        docs = docs.join(doc_ledger.select("doc_oid"), on="doc_oid", how="left_anti")
    return coerce_documents(docs)


def merge_batch(raw: DataFrame, batch: Batch) -> DataFrame:
    """Raw upserted with the batch: the last arrival wins, except that customer_id
    keeps its first value (the stored row's when there is one)."""
    arrivals = batch.arrivals()
    if arrivals is None:
        return raw.select(*SALES_FIELDS)
    return upsert(raw, arrivals, "transaction_id", SALES_FIELDS, keep_first=["customer_id"])


def load_log(batch: Batch) -> DataFrame:
    """Per CSV object and for the document collection as a whole: rows read, rows set
    aside as malformed and rows upserted."""
    bad = F.col("bad_field").isNotNull()
    parts = []
    if batch.csv is not None:
        parts.append(
            batch.csv.groupBy("object_key").agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(bad).alias("rows_malformed"))
            .select(F.lit("csv").alias("source"), F.col("object_key").alias("name"), "rows_read", "rows_malformed")
        )
    if batch.docs is not None:
        parts.append(
            batch.docs.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(bad).alias("rows_malformed"))
            .select(F.lit("doc").alias("source"), F.lit("documents").alias("name"), "rows_read", "rows_malformed")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "source",
        "name",
        F.col("rows_read").cast("long"),
        F.col("rows_malformed").cast("long"),
        (F.col("rows_read") - F.col("rows_malformed")).cast("long").alias("rows_upserted"),
    )


def reused(df: DataFrame) -> DataFrame:
    """Keep a frame that several writes of one step read. Lineage stays short because
    every step starts from written tables, so a lost cached block is recomputed from
    them; nothing outlives the step."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def release(*frames: DataFrame | None) -> None:
    for df in frames:
        if df is not None:
            df.unpersist()


def ingest(
    store: TableStore,
    drop_rows: DataFrame | None = None,
    doc_rows: DataFrame | None = None,
    validate: bool = True,
    load_time: dt.datetime | None = None,
    record: bool = True,
    rewrite: bool = True,
) -> Batch:
    """Load one batch into ``store`` and return it. Without ``record``, the caller writes
    the ledgers (:func:`record_consumed`) once its own steps are done, and releases the batch.

    With ``validate``, merged rows that break a rule and were never rejected are
    appended to ``rejected`` with their reason and ``load_time``, and raw keeps only
    rows whose id has never been rejected. Without it, raw is the plain upsert; then
    ``rewrite=False`` writes only the batch's transactions, for many small loads in turn.
    """
    at = load_time or utc_now()
    raw = store.read("raw")
    # The coerced batch feeds the merge, the set-aside rows and the ledgers; it is kept
    # so the sources are read and parsed once per load.
    batch = Batch(
        csv=reused(csv_batch(drop_rows, store.read("load_ledger"))) if drop_rows is not None else None,
        docs=reused(document_batch(doc_rows, store.read("doc_ledger"))) if doc_rows is not None else None,
    )
    reasoned = None
    if validate:
        # Ids rejected before leave while the merged rows still lie by id, so that neither
        # of the two writes has to move them again.
        rejected = store.read("rejected")
        reasoned = reused(with_reason(purge_rejected(merge_batch(raw, batch), rejected)))
        store.append("rejected", new_rejects(reasoned, rejected, at))
        store.replace("raw", reasoned.where(F.col("rejection_reason").isNull()), sort_by=["transaction_id"])
    elif rewrite:
        store.replace("raw", merge_batch(raw, batch), sort_by=["transaction_id"])
    else:
        changes = merge_batch(raw.limit(0), batch)
        store.merge("raw", changes.withColumn(REMOVED, F.lit(False)))
    aside = batch.set_aside()
    if aside is not None:
        # A batch that is run again after a stop adds no row twice.
        aside = aside.join(store.read("malformed").select("source", "locator"), ["source", "locator"], "left_anti")
        store.append("malformed", aside.withColumn("set_aside_at", instant(at)))
        store.append("load_log", load_log(batch).withColumn("loaded_at", instant(at)))
    release(reasoned)
    if record:
        record_consumed(store, batch, at)
        release(batch.csv, batch.docs)
    return batch


def with_first_customer(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` (one per transaction) with the customer that their transaction has in ``stored``,
    if it is there."""
    known = stored.groupBy("transaction_id").agg(F.first("customer_id").alias("_customer"), F.lit(True).alias("_known"))
    customer = F.when(F.col("_known"), F.col("_customer")).otherwise(F.col("customer_id"))
    return rows.join(known, "transaction_id", "left").withColumn("customer_id", customer).drop("_customer", "_known")


def ingest_next(store: TableStore, drop_rows: DataFrame, ledger: DataFrame) -> None:
    """Load a small batch of CSV objects into a raw table that a validated load left. The
    outcome is that of :func:`ingest`, but only the batch's transactions are written: raw
    holds no other row that a rule or an earlier rejection could take out."""
    at = utc_now()
    batch = Batch(csv=reused(csv_batch(drop_rows, ledger)))
    merged = merge_batch(store.spark.createDataFrame([], store.schema("raw")), batch)
    merged = reused(with_reason(purge_rejected(merged, store.read("rejected"))))
    refused = merged.where(F.col("rejection_reason").isNotNull())
    stored = store.read("raw", refused.select("transaction_id"))
    store.append("rejected", with_first_customer(refused, stored).withColumn("rejected_at", F.lit(at)))
    # These depend on one another in no way; small writes spend most of their time waiting.
    writes = [
        lambda: store.merge("raw", merged.withColumn(REMOVED, F.col("rejection_reason").isNotNull())),
        lambda: store.append("malformed", batch.set_aside().withColumn("set_aside_at", instant(at))),
        lambda: store.append("load_log", load_log(batch).withColumn("loaded_at", instant(at))),
    ]
    with ThreadPoolExecutor() as pool:
        list(pool.map(lambda write: write(), writes))
    record_consumed(store, batch, at)
    release(batch.csv, merged)


def record_consumed(store: TableStore, batch: Batch, at: dt.datetime) -> None:
    """Ledger rows for the batch's CSV objects and documents, written after their rows."""
    if batch.csv is not None:
        objects = batch.csv.groupBy("object_key").agg(F.count(F.lit(1)).alias("row_count"))
        store.append(
            "load_ledger",
            objects.select("object_key", F.lit("csv").alias("source"), instant(at).alias("loaded_at"), "row_count"),
        )
    if batch.docs is not None:
        store.append("doc_ledger", batch.docs.select("doc_oid", "exported_at", instant(at).alias("loaded_at")))
