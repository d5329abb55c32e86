"""Integrity checks over the warehouse tables."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.quality import key_violations, orphan_rows
from tallyhouse.schemas import SALES_FIELDS


def warehouse_key_violations(
    raw: DataFrame,
    rejected: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_payment: DataFrame,
    fact: DataFrame,
) -> DataFrame:
    """Duplicate and missing keys of every warehouse table. Payment names are unique but
    may be missing."""
    return key_violations(
        {
            "raw_txn": (raw, ["transaction_id"], ["transaction_id"]),
            "rejected_txn": (rejected, ["transaction_id"], ["transaction_id"]),
            "dim_customer": (dim_customer, ["customer_id"], ["customer_id"]),
            "dim_product": (dim_product, ["product_id"], ["product_id"]),
            "dim_payment_method": (dim_payment, ["payment_method_id", "payment_method"], ["payment_method_id"]),
            "fact_sales": (fact, ["transaction_id"], ["transaction_id", "customer_id", "product_id", "payment_method_id"]),
        }
    )


def fact_orphans(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, dim_payment: DataFrame) -> DataFrame:
    return orphan_rows(
        fact,
        {
            "customer": (dim_customer, "customer_id"),
            "product": (dim_product, "product_id"),
            "payment_method": (dim_payment, "payment_method_id"),
        },
    )


def reconciliation(
    raw: DataFrame,
    rejected: DataFrame,
    fact: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_payment: DataFrame,
) -> DataFrame:
    """One row per invariant with its number of offending rows.

    raw_rejected_overlap: raw rows whose id was rejected. fact_orphans, key_violations:
    rows of those checks. mart_revenue: facts the sales mart drops for lack of a
    product row. raw_not_loaded: raw rows with a known payment name and no fact.
    """
    def counted(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("offending")).select(F.lit(name).alias("check_name"), "offending")

    rejected_ids = rejected.select("transaction_id").distinct()
    product_ids = dim_product.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    names = dim_payment.select("payment_method").where(F.col("payment_method").isNotNull()).distinct()
    parts = [
        counted("raw_rejected_overlap", raw.select("transaction_id").join(rejected_ids, "transaction_id", "left_semi")),
        counted("fact_orphans", fact_orphans(fact, dim_customer, dim_product, dim_payment)),
        counted("key_violations", warehouse_key_violations(raw, rejected, dim_customer, dim_product, dim_payment, fact)),
        counted("mart_revenue", fact.select("product_id").join(product_ids, "product_id", "left_anti")),
        counted(
            "raw_not_loaded",
            raw.select("transaction_id", "payment_method")
            .join(names, "payment_method", "left_semi")
            .join(fact.select("transaction_id"), "transaction_id", "left_anti"),
        ),
    ]
    out = reduce(DataFrame.unionByName, parts)
    return out.select("check_name", F.col("offending").cast("long"), (F.col("offending") == 0).alias("passed"))


def redelivery_conflicts(batch_versions: DataFrame, stored_versions: DataFrame) -> DataFrame:
    """Ids with at least two versions among batch rows and stored rows (18 columns
    each): deliveries in the batch, whether stored, and distinct versions (NULL equal
    to NULL). Versions are first reduced per (id, tuple), so a much-repeated id is
    combined map-side."""
    rows = batch_versions.select(*SALES_FIELDS, F.lit(1).alias("_batch"), F.lit(0).alias("_stored")).unionByName(
        stored_versions.select(*SALES_FIELDS, F.lit(0).alias("_batch"), F.lit(1).alias("_stored"))
    )
    per_version = rows.groupBy(*SALES_FIELDS).agg(
        F.sum("_batch").alias("_b"), F.sum("_stored").alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    per_id = per_version.groupBy("transaction_id").agg(
        F.sum("_b").cast("long").alias("deliveries"),
        (F.sum("_s") > 0).alias("stored"),
        F.count(F.lit(1)).cast("long").alias("distinct_versions"),
        F.sum("_n").alias("_versions"),
    )
    return per_id.where(F.col("_versions") >= 2).select("transaction_id", "deliveries", "stored", "distinct_versions")


def label_variants(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Labels of ``columns`` spelled in several ways, with the most frequent spelling.

    Spellings are variants if they differ only in case, outer white space or composed
    and decomposed letters. Only distinct spellings reach Python. NULLs are left out.
    """

    @F.pandas_udf("string")
    def plain(labels: pd.Series) -> pd.Series:
        return labels.map(lambda label: unicodedata.normalize("NFC", label).strip().lower())

    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in columns]))
    counts = rows.select(cells.alias("_cell")).select("_cell.*").where("spelling is not null")
    counts = counts.groupBy("column_name", "spelling").agg(F.count(F.lit(1)).alias("rows"))
    variants = Window.partitionBy("column_name", "_label")
    ranked = counts.withColumn("_label", plain("spelling")).select(
        "column_name",
        "spelling",
        F.min(F.struct(-F.col("rows"), F.col("spelling").alias("spelling"))).over(variants)["spelling"].alias("preferred"),
        "rows",
        F.count(F.lit(1)).over(variants).alias("_spellings"),
    )
    return ranked.where("_spellings > 1").drop("_spellings")
