"""Validation, quarantine and the integrity checks a load relies on."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.rules import first_broken_rule
from tallyhouse.schemas import CUSTOMER_ATTRIBUTES, REJECTED, SALES_FIELDS


def classify_rejects(df: DataFrame, rules: list[tuple[str, Column]] | None = None, missing: str = "reject") -> DataFrame:
    """Rows that break a validity rule, each with ``rejection_reason``: the first rule
    it breaks."""
    return df.withColumn("rejection_reason", first_broken_rule(rules, missing)).where(
        F.col("rejection_reason").isNotNull()
    )


def with_reason(df: DataFrame, rules: list[tuple[str, Column]] | None = None, missing: str = "reject") -> DataFrame:
    """All rows, with ``rejection_reason`` NULL for rows that break no rule."""
    return df.withColumn("rejection_reason", first_broken_rule(rules, missing))


def new_rejects(reasoned: DataFrame, rejected: DataFrame, at: dt.datetime | Column | None = None) -> DataFrame:
    """Rejected-table rows for rows with a reason whose id was never rejected before.

    An id keeps its first rejection: re-sent bad ids add nothing. ``at`` is the load
    time stored in ``rejected_at`` (a time without zone); by default the current time.
    """
    when = at if isinstance(at, Column) else (F.lit(at).cast(T.TimestampNTZType()) if at else F.localtimestamp())
    fresh = reasoned.where(F.col("rejection_reason").isNotNull()).join(
        rejected.select("transaction_id"), on="transaction_id", how="left_anti"
    )
    return fresh.select(*SALES_FIELDS, "rejection_reason", when.cast(T.TimestampNTZType()).alias("rejected_at")).select(
        *[F.col(f.name).cast(f.dataType) for f in REJECTED.fields]
    )


def purge_rejected(raw: DataFrame, rejected: DataFrame) -> DataFrame:
    """Raw rows whose transaction id has never been rejected."""
    return raw.join(rejected.select("transaction_id"), on="transaction_id", how="left_anti")


def _duplicates(df: DataFrame, table: str, column: str) -> DataFrame:
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("key_column"),
            F.col(column).cast("string").alias("key_value"),
            F.lit("duplicate").alias("problem"),
            F.col("rows"),
        )
    )


def _nulls(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).alias("rows")) for c in columns])).alias("s")
    )
    return stacked.where(F.col("s.rows") > 0).select(
        F.lit(table).alias("table_name"),
        F.col("s.key_column"),
        F.lit(None).cast("string").alias("key_value"),
        F.lit("null").alias("problem"),
        F.col("s.rows").cast("long").alias("rows"),
    )


def key_violations(tables: dict[str, tuple[DataFrame, Sequence[str], Sequence[str]]]) -> DataFrame:
    """Duplicate and missing keys. ``tables`` maps a table name to (frame, unique
    columns, required columns). NULLs are never duplicates of each other."""
    parts = []
    for name, (df, unique, required) in tables.items():
        for k in unique:
            parts.append(_duplicates(df, name, k))
        parts.append(_nulls(df, name, list(required)))
    return reduce(DataFrame.unionByName, parts)


def orphan_rows(fact: DataFrame, parents: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """(transaction_id, missing) for each fact and foreign key without a parent row.
    ``parents`` maps a label to (dimension, key column). A NULL key is an orphan."""
    parts = []
    for label, (dim, key) in parents.items():
        keys = dim.select(key).where(F.col(key).isNotNull()).distinct()
        parts.append(
            fact.select("transaction_id", key)
            .join(keys, on=key, how="left_anti")
            .select("transaction_id", F.lit(label).alias("missing"))
        )
    return reduce(DataFrame.unionByName, parts)


def _changed_list(pairs: Sequence[tuple[str, Column, Column]]) -> Column:
    """Names whose two sides differ, NULL equal to NULL, joined by ','."""
    return F.concat_ws(",", *[F.when(~a.eqNullSafe(b), F.lit(n)) for n, a, b in pairs])


def dimension_drift(raw: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Raw rows whose customer attributes differ from the dimension's first version."""
    d = dim_customer.select("customer_id", *[F.col(a).alias("dim_" + a) for a in CUSTOMER_ATTRIBUTES])
    joined = raw.select("transaction_id", "customer_id", *CUSTOMER_ATTRIBUTES).join(d, on="customer_id", how="inner")
    changed = _changed_list([(a, F.col(a), F.col("dim_" + a)) for a in CUSTOMER_ATTRIBUTES])
    return joined.select("transaction_id", "customer_id", changed.alias("changed")).where(F.col("changed") != F.lit(""))


def category_conflicts(raw: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Raw rows whose product category differs from the dimension's."""
    d = dim_product.select("product_id", F.col("product_category").alias("dim_category"))
    joined = raw.select("transaction_id", "product_id", F.col("product_category").alias("raw_category")).join(
        d, on="product_id", how="inner"
    )
    return joined.where(~F.col("raw_category").eqNullSafe(F.col("dim_category")))


def unloadable_rows(raw: DataFrame) -> DataFrame:
    """Raw rows the fact load cannot use: no customer, no product or no payment method."""
    problem = (
        F.when(F.col("customer_id").isNull(), F.lit("no customer"))
        .when(F.col("product_id").isNull(), F.lit("no product"))
        .when(F.col("payment_method").isNull(), F.lit("no payment method"))
    )
    return raw.select("transaction_id", problem.alias("problem")).where(F.col("problem").isNotNull())


# Fact columns compared with the raw row, in report order.
DIVERGENCE_COLUMNS = [
    "customer_id",
    "product_id",
    "purchase_date",
    "purchase_hour",
    "original_price",
    "discount_pct",
    "final_price",
    "quantity",
    "purchase_amount",
    "is_weekend",
    "is_black_friday",
]


def fact_raw_divergence(fact: DataFrame, raw: DataFrame, rejected: DataFrame) -> DataFrame:
    """Facts whose raw row is gone or differs; status 'rejected', 'missing' or 'changed'."""
    r = raw.select("transaction_id", F.lit(True).alias("_in_raw"), *[F.col(c).alias("raw_" + c) for c in DIVERGENCE_COLUMNS])
    rej = rejected.select("transaction_id").distinct().withColumn("_rejected", F.lit(True))
    joined = fact.select("transaction_id", *DIVERGENCE_COLUMNS).join(r, "transaction_id", "left").join(
        rej, "transaction_id", "left"
    )
    changed = _changed_list([(c, F.col(c), F.col("raw_" + c)) for c in DIVERGENCE_COLUMNS])
    diverges = F.col("_in_raw").isNull() | (changed != F.lit(""))
    status = (
        F.when(~diverges, F.lit(None).cast("string"))
        .when(F.col("_rejected").isNotNull(), F.lit("rejected"))
        .when(F.col("_in_raw").isNull(), F.lit("missing"))
        .otherwise(F.lit("changed"))
    )
    return joined.select(
        "transaction_id",
        status.alias("status"),
        F.when(status == F.lit("changed"), changed).alias("changed"),
    ).where(F.col("status").isNotNull())
