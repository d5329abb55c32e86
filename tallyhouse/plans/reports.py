"""Business reports over the star schema and data-quality trends.

Amounts are summed exactly in decimals and handed out as doubles; ratios divide the
exact totals. Rankings use a distributed row numbering, never a single-task sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.scalars import discount_type, exact_double, utc_day
from tallyhouse.operators.keyed import global_row_number
from tallyhouse.operators.quality import classify_rejects


# Wide enough for any total; a sum of sums would widen it further and make ratios coarser.
TOTAL = "decimal(28,4)"


def _totals(fact: DataFrame, key: str, dimension: DataFrame, attribute: str) -> DataFrame:
    """Transactions, revenue and units per member of a dimension, with its attribute. Facts
    are summed before the join, which then sees one row per member, however many facts a
    member has."""
    sums = fact.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("purchase_amount").alias("_amount"), F.sum("quantity").alias("_quantity")
    )
    return sums.join(dimension.select(key, attribute), on=key)


def _sum(column: str) -> Column:
    return F.sum(column).cast(TOTAL)


def revenue_by_segment(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Revenue and transactions per customer segment, ranked by revenue (ties by
    segment in byte order, NULL last)."""
    totals = _totals(fact, "customer_id", dim_customer, "customer_segment").groupBy("customer_segment").agg(
        _sum("_amount").alias("_exact"), F.sum("_n").alias("transactions")
    )
    ranked = global_row_number(
        totals,
        [F.col("_exact").desc_nulls_last(), F.col("customer_segment").asc_nulls_last()],
        "revenue_rank",
    )
    return ranked.select(
        "customer_segment", exact_double(F.col("_exact")).alias("revenue"), "transactions", "revenue_rank"
    )


def spend_by_age_group(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Total spend, distinct customers and spend per customer by age group."""
    totals = _totals(fact, "customer_id", dim_customer, "age_group").groupBy("age_group").agg(
        _sum("_amount").alias("_exact"), F.count_distinct("customer_id").alias("customers")
    )
    return totals.select(
        "age_group",
        exact_double(F.col("_exact")).alias("total_spend"),
        "customers",
        (F.col("_exact") / F.col("customers")).cast("double").alias("spend_per_customer"),
    )


def popular_categories(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Transactions and units per category, ranked by transactions, then units, then
    category in byte order with NULL last."""
    totals = _totals(fact, "product_id", dim_product, "product_category").groupBy("product_category").agg(
        F.sum("_n").alias("transactions"), F.coalesce(_sum("_quantity"), F.lit(0)).alias("_units")
    )
    ranked = global_row_number(
        totals,
        [F.col("transactions").desc(), F.col("_units").desc(), F.col("product_category").asc_nulls_last()],
        "popularity_rank",
    )
    return ranked.select("product_category", "transactions", exact_double(F.col("_units")).alias("units"), "popularity_rank")


def revenue_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue per product category (the dimension's category)."""
    return _totals(fact, "product_id", dim_product, "product_category").groupBy("product_category").agg(
        exact_double(_sum("_amount")).alias("revenue")
    )


def revenue_trend(fact: DataFrame) -> DataFrame:
    """Revenue and transactions per UTC calendar day; every fact counts."""
    return fact.groupBy(utc_day(F.col("purchase_date")).alias("purchase_day")).agg(
        exact_double(F.sum("purchase_amount")).alias("revenue"), F.count(F.lit(1)).alias("transactions")
    )


def average_order_value(fact: DataFrame) -> DataFrame:
    """Overall revenue over transactions, from the exact totals (one row)."""
    t = fact.agg(F.sum("purchase_amount").alias("_exact"), F.count(F.lit(1)).alias("transactions"))
    return t.select(
        exact_double(F.col("_exact")).alias("revenue"),
        "transactions",
        F.when(F.col("transactions") > 0, F.col("_exact").cast("double") / F.col("transactions")).alias(
            "average_order_value"
        ),
    )


def discount_volume(fact: DataFrame) -> DataFrame:
    """Share of transactions and units per transaction by discount class, with the
    uplift over undiscounted sales. At most two rows reach the window."""
    per_type = fact.groupBy(discount_type(F.col("discount_pct")).alias("discount_type")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("quantity").alias("_units")
    )
    everything = Window.partitionBy()
    upt = F.col("_units").cast("double") / F.col("transactions")
    base = F.max(F.when(F.col("discount_type") == F.lit("NO_DISCOUNT"), upt)).over(everything)
    return per_type.select(
        "discount_type",
        "transactions",
        (F.col("transactions") / F.sum("transactions").over(everything)).cast("double").alias("transaction_share"),
        upt.alias("units_per_transaction"),
        F.when(F.col("discount_type") == F.lit("NO_DISCOUNT"), F.lit(0.0))
        .when(base.isNull() | (base == F.lit(0.0)), F.lit(None).cast("double"))
        .otherwise(upt / base - F.lit(1.0))
        .alias("uplift_vs_no_discount"),
    )


def campaign_effectiveness(fact: DataFrame) -> DataFrame:
    """Revenue, transactions, order value, active days and revenue per active day by
    campaign flag value (each value, NULL included, its own group)."""
    t = fact.groupBy("is_black_friday").agg(
        F.sum("purchase_amount").alias("_exact"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct(utc_day(F.col("purchase_date"))).alias("active_days"),
    )
    return t.select(
        "is_black_friday",
        exact_double(F.col("_exact")).alias("revenue"),
        "transactions",
        (F.col("_exact").cast("double") / F.col("transactions")).alias("average_order_value"),
        "active_days",
        F.try_divide(F.col("_exact").cast("double"), F.col("active_days")).alias("revenue_per_active_day"),
    )


def discount_revenue_impact(fact: DataFrame) -> DataFrame:
    """List-price revenue, actual revenue and their difference by discount class."""
    t = fact.groupBy(discount_type(F.col("discount_pct")).alias("discount_type")).agg(
        F.sum(F.col("original_price") * F.col("quantity")).alias("_list"),
        F.sum("purchase_amount").alias("_actual"),
    )
    return t.select(
        "discount_type",
        exact_double(F.col("_list")).alias("list_revenue"),
        exact_double(F.col("_actual")).alias("actual_revenue"),
        exact_double(F.col("_list") - F.col("_actual")).alias("discount_cost"),
    )


def rejection_trend(rejected: DataFrame) -> DataFrame:
    """Rejected rows and distinct customers per day of rejection and reason."""
    return rejected.groupBy(F.to_date("rejected_at").alias("rejected_day"), "rejection_reason").agg(
        F.count(F.lit(1)).alias("rejected"), F.count_distinct("customer_id").alias("customers")
    )


def reason_counts(rows: DataFrame) -> DataFrame:
    """Rule breaks per reason over rows classified one by one: rows and distinct ids."""
    return classify_rejects(rows).groupBy("rejection_reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("transaction_id").alias("transactions")
    )


def customer_retention(fact: DataFrame) -> DataFrame:
    """How many customers come back, and what they spend, by month of first purchase and
    months since then; customers first seen with a campaign purchase form cohorts of
    their own. Facts without a date are left out; days and months are UTC."""
    day = utc_day(F.col("purchase_date"))
    # The smallest pair is a customer's first day, with 0 if any purchase of it was a campaign one.
    first = F.min(F.struct(day.alias("day"), F.when(F.col("is_black_friday") == F.lit(1), 0).otherwise(1).alias("plain")))
    monthly = fact.where("purchase_date is not null").groupBy("customer_id", F.trunc(day, "month").alias("_month"))
    monthly = monthly.agg(first.alias("_first"), F.sum("purchase_amount").alias("_exact"))
    monthly = monthly.withColumn("_first", F.min("_first").over(Window.partitionBy("customer_id")))
    cohort_month = F.trunc("_first.day", "month")
    months = (F.year("_month") - F.year(cohort_month)) * 12 + F.month("_month") - F.month(cohort_month)
    cohorts = monthly.groupBy(
        cohort_month.alias("cohort_month"), (F.col("_first.plain") == 0).alias("won_by_campaign"), months.alias("months_since")
    ).agg(F.count(F.lit(1)).alias("customers"), exact_double(F.coalesce(F.sum("_exact"), F.lit(0))).alias("revenue"))
    whole = Window.partitionBy("cohort_month", "won_by_campaign")
    cohorts = cohorts.withColumn("cohort_size", F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(whole))
    return cohorts.select(
        "cohort_month",
        "won_by_campaign",
        "months_since",
        "cohort_size",
        "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
        "revenue",
    )
