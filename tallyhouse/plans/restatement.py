"""Rebuilding the star schema and the marts from raw.

Facts and dimension members keep their first loaded version, so corrections and later
rejections never reach them. A restatement loads them anew from the current raw table
and tells how the published daily sales change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.scalars import exact_double
from tallyhouse.operators.quality import unloadable_rows
from tallyhouse.plans.marts import daily_category_facts, refresh_marts
from tallyhouse.plans.star import check_new_facts, new_customers, new_facts, new_payment_methods, new_products
from tallyhouse.sources.tables import TableStore


def _daily_sales(fact: DataFrame, dim_product: DataFrame, run: str) -> DataFrame:
    """Exact revenue and transactions per day and category, in columns named for the run."""
    amount = F.sum(F.coalesce("purchase_amount", F.lit(0).cast("decimal(18,4)")))
    return daily_category_facts(fact, dim_product).groupBy("purchase_date", "product_category").agg(
        amount.alias(f"{run}_amount"), F.count(F.lit(1)).alias(f"{run}_transactions")
    )


def sales_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Both runs' daily sales side by side, 0 where a run lacks the group. NULL is a value
    of its own for the day and for the category."""
    both = old.unionByName(new, allowMissingColumns=True).groupBy("purchase_date", "product_category")

    def total(name: str):
        return F.coalesce(F.sum(name), F.lit(0))

    summed = both.agg(*[total(f"{run}_{what}").alias(f"{run}_{what}") for what in ("amount", "transactions") for run in ("old", "new")])
    return summed.select(
        "purchase_date",
        "product_category",
        exact_double(F.col("old_amount")).alias("old_amount"),
        exact_double(F.col("new_amount")).alias("new_amount"),
        exact_double(F.col("new_amount") - F.col("old_amount")).alias("amount_change"),
        F.col("old_transactions").cast("long").alias("old_transactions"),
        F.col("new_transactions").cast("long").alias("new_transactions"),
    )


def restate(store: TableStore) -> DataFrame:
    """Replace dimensions, facts and marts with what raw alone gives, and return the changes
    in daily sales. Raw rows that give no fact are listed in ``unloadable``. Raw and rejected
    stay as they are; a second run gives the same tables."""
    raw = store.read("raw")
    old = _daily_sales(store.read("fact_sales"), store.read("dim_product"), "old")
    store.replace("unloadable", unloadable_rows(raw), sort_by=["transaction_id"])
    for name, members in (("dim_customer", new_customers), ("dim_product", new_products), ("dim_payment_method", new_payment_methods)):
        store.replace(name, members(raw, store.read(name).limit(0)))
    methods = store.read("dim_payment_method")
    usable = raw.where("customer_id is not null and product_id is not null")
    facts = new_facts(usable, methods, store.read("fact_sales").limit(0))
    check_new_facts(store, facts, store.read("dim_customer"), store.read("dim_product"), methods)
    store.replace("fact_sales", facts)
    refresh_marts(store)
    return sales_changes(old, _daily_sales(store.read("fact_sales"), store.read("dim_product"), "new"))
