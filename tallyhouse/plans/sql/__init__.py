"""DuckDB SQL stating what some queries return, used to check them.

Each file is named for what it computes; the SQL reads the source tables as views
named after them (drop_rows, doc_rows, raw_txn, rejected_txn, dim_customer,
dim_product, dim_payment_method, fact_sales, load_ledger).
"""

from __future__ import annotations

from importlib import resources

# Query name -> SQL file stating its result.
ORACLE_FILES: dict[str, str] = {
    "normalize_csv_rows": "normalized_csv_lines",
    "classify_rejects": "csv_line_rejections",
    "unconsumed_sources": "unloaded_csv_objects",
    "csv_drop_ingest": "raw_after_csv_upsert",
    "purge_rejected_raw": "raw_without_rejected",
    "key_violations": "warehouse_key_violations",
    "fact_orphans": "facts_without_dimension_rows",
    "dimension_drift": "customer_attribute_drift",
    "product_category_conflicts": "raw_category_conflicts",
    "unloadable_raw_rows": "raw_rows_without_fact_keys",
    "fact_raw_divergence": "facts_diverging_from_raw",
    "rejection_trend": "rejections_per_day",
    "sales_performance_mart": "daily_category_sales",
    "customer_profile_mart": "customer_profiles",
    "discount_effectiveness_mart": "discount_class_totals",
    "scalar_expressions": "fact_derived_values",
    "revenue_by_segment": "segment_revenue_ranking",
    "spend_by_age_group": "age_group_spend",
    "popular_categories": "category_popularity_ranking",
    "revenue_by_category": "category_revenue",
    "revenue_trend": "daily_revenue",
    "average_order_value": "overall_order_value",
    "discount_volume": "discount_class_volume",
    "campaign_effectiveness": "campaign_day_sales",
    "discount_revenue_impact": "discount_cost",
    "customer_retention": "customer_cohorts",
    "load_dim_customer": "customer_dimension_after_load",
    "load_dim_product": "product_dimension_after_load",
    "load_dim_payment_method": "payment_dimension_after_load",
    "load_fact_sales": "fact_table_after_load",
    "warehouse_reconciliation": "warehouse_invariant_checks",
}


def sql_text(name: str) -> str:
    return resources.files(__package__).joinpath(name + ".sql").read_text()


def oracle_queries() -> dict[str, str]:
    return {query: sql_text(file) for query, file in ORACLE_FILES.items()}
