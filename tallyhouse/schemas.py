"""Column lists and Spark schemas of every table the warehouse reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

DECIMAL = T.DecimalType(18, 4)

# The 18 sales fields, in source file column order.
SALES_FIELDS = [
    "transaction_id",
    "customer_id",
    "age_group",
    "gender",
    "city",
    "customer_segment",
    "product_id",
    "product_category",
    "original_price",
    "discount_pct",
    "final_price",
    "quantity",
    "purchase_amount",
    "payment_method",
    "purchase_date",
    "purchase_hour",
    "is_weekend",
    "is_black_friday",
]

TEXT_FIELDS = [
    "transaction_id",
    "customer_id",
    "age_group",
    "gender",
    "city",
    "customer_segment",
    "product_id",
    "product_category",
    "payment_method",
]
DECIMAL_FIELDS = [
    "original_price",
    "discount_pct",
    "final_price",
    "quantity",
    "purchase_amount",
    "is_weekend",
    "is_black_friday",
]
# Fields that documents carry as whole numbers; their fractions are cut off on load.
DOCUMENT_INTEGER_FIELDS = ["discount_pct", "quantity", "purchase_hour", "is_weekend", "is_black_friday"]
CUSTOMER_ATTRIBUTES = ["age_group", "gender", "city", "customer_segment"]


def _field_type(name: str) -> T.DataType:
    if name in DECIMAL_FIELDS:
        return DECIMAL
    if name == "purchase_date":
        return T.TimestampType()
    if name == "purchase_hour":
        return T.IntegerType()
    return T.StringType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SALES_TEXT = struct(*[(f, T.StringType()) for f in SALES_FIELDS])
RAW = struct(*[(f, _field_type(f)) for f in SALES_FIELDS])
REJECTED = T.StructType(
    RAW.fields
    + [
        T.StructField("rejection_reason", T.StringType(), True),
        T.StructField("rejected_at", T.TimestampNTZType(), True),
    ]
)

DROP_ROWS = struct(
    ("object_key", T.StringType()),
    ("line_no", T.LongType()),
    ("landed_at", T.TimestampType()),
    *[(f, T.StringType()) for f in SALES_FIELDS],
)
DOC_ROWS = struct(("doc_oid", T.StringType()), ("exported_at", T.TimestampType()), ("body", T.StringType()))

CSV_LINES = struct(("object_key", T.StringType()), ("line_no", T.LongType()), *[(f, T.StringType()) for f in SALES_FIELDS])
DOCUMENT_TEXT = struct(("doc_oid", T.StringType()), *[(f, T.StringType()) for f in SALES_FIELDS])

DIM_CUSTOMER = struct(("customer_id", T.StringType()), *[(a, T.StringType()) for a in CUSTOMER_ATTRIBUTES])
DIM_PRODUCT = struct(("product_id", T.StringType()), ("product_category", T.StringType()))
DIM_PAYMENT_METHOD = struct(("payment_method_id", T.LongType()), ("payment_method", T.StringType()))

FACT_COLUMNS = [
    "transaction_id",
    "customer_id",
    "product_id",
    "payment_method_id",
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
FACT_SALES = struct(
    *[(c, T.LongType() if c == "payment_method_id" else _field_type(c)) for c in FACT_COLUMNS]
)

LOAD_LEDGER = struct(
    ("object_key", T.StringType()),
    ("source", T.StringType()),
    ("loaded_at", T.TimestampType()),
    ("row_count", T.LongType()),
)
# Documents already upserted into raw; the collection itself is never modified.
DOC_LEDGER = struct(("doc_oid", T.StringType()), ("exported_at", T.TimestampType()), ("loaded_at", T.TimestampType()))
# Source lines and documents that could not be coerced, kept for inspection.
MALFORMED = struct(
    ("source", T.StringType()),
    ("locator", T.StringType()),
    ("transaction_id", T.StringType()),
    ("field", T.StringType()),
    ("set_aside_at", T.TimestampType()),
)

SALES_PERFORMANCE = struct(
    ("purchase_date", T.DateType()),
    ("product_category", T.StringType()),
    ("total_amount", T.DoubleType()),
    ("mean_amount", T.DoubleType()),
    ("transaction_count", T.LongType()),
    ("unique_customers", T.LongType()),
)
CUSTOMER_PROFILE = struct(
    ("customer_id", T.StringType()),
    ("total_amount", T.DoubleType()),
    ("total_items", T.LongType()),
    ("preferred_category", T.StringType()),
    ("preferred_buying_day", T.StringType()),
)
DISCOUNT_EFFECTIVENESS = struct(
    ("discount_type", T.StringType()),
    ("total_quantity", T.LongType()),
    ("total_amount", T.DoubleType()),
    ("transaction_count", T.LongType()),
)

# State of incrementally maintained aggregates: exact partial totals per group and
# the (group, member) pairs already counted, tagged with the micro-batch that added them.
SALES_PERFORMANCE_TOTALS = struct(
    ("purchase_date", T.DateType()),
    ("product_category", T.StringType()),
    ("amount_sum", T.DecimalType(38, 4)),
    ("amount_count", T.LongType()),
    ("transaction_count", T.LongType()),
    ("unique_customers", T.LongType()),
    ("batch_id", T.LongType()),
)
SALES_PERFORMANCE_MEMBERS = struct(
    ("purchase_date", T.DateType()),
    ("product_category", T.StringType()),
    ("member", T.StringType()),
    ("batch_id", T.LongType()),
)
# Rule breaks per reason and transaction that each micro-batch found.
REASON_PARTS = struct(
    ("rejection_reason", T.StringType()), ("transaction_id", T.StringType()), ("rows", T.LongType()), ("batch_id", T.LongType())
)

# What document streams made of each document, until the other tables are brought up to date.
DOCUMENT_LOG = T.StructType(
    [
        *struct(("doc_oid", T.StringType()), ("exported_at", T.TimestampType())).fields,
        *RAW.fields,
        *struct(("bad_field", T.StringType()), ("rejection_reason", T.StringType()), ("fate", T.StringType())).fields,
        *struct(("batch_id", T.LongType()), ("logged_at", T.TimestampType())).fields,
    ]
)

# What each load read from each CSV object and from the documents.
LOAD_LOG = struct(
    ("source", T.StringType()),
    ("name", T.StringType()),
    ("rows_read", T.LongType()),
    ("rows_malformed", T.LongType()),
    ("rows_upserted", T.LongType()),
    ("loaded_at", T.TimestampType()),
)
# Why fact loads were refused, one row per problem.
REFUSED_FACTS = struct(("transaction_id", T.StringType()), ("problem", T.StringType()), ("refused_at", T.TimestampType()))
# Raw rows that the last restatement could not turn into facts.
UNLOADABLE = struct(("transaction_id", T.StringType()), ("problem", T.StringType()))

# Every table of the warehouse, by the name it is stored under.
TABLES: dict[str, T.StructType] = {
    "raw": RAW,
    "document_log": DOCUMENT_LOG,
    "rejected": REJECTED,
    "load_ledger": LOAD_LEDGER,
    "doc_ledger": DOC_LEDGER,
    "malformed": MALFORMED,
    "unloadable": UNLOADABLE,
    "load_log": LOAD_LOG,
    "refused_facts": REFUSED_FACTS,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_payment_method": DIM_PAYMENT_METHOD,
    "fact_sales": FACT_SALES,
    "sales_performance": SALES_PERFORMANCE,
    "customer_profile": CUSTOMER_PROFILE,
    "discount_effectiveness": DISCOUNT_EFFECTIVENESS,
    "sales_performance_totals": SALES_PERFORMANCE_TOTALS,
    "sales_performance_members": SALES_PERFORMANCE_MEMBERS,
    "rejection_reason_parts": REASON_PARTS,
}

# Tables that changes can be merged into, with their key, and the columns that keep the
# value of a key's first row.
MERGE_KEYS = {"raw": "transaction_id"}
MERGE_KEEPS_FIRST = {"raw": ["customer_id"]}

# Names of the input tables in a source folder (one Parquet file each) and the
# warehouse table each seeds.
SOURCE_TABLES = {
    "drop_rows": None,
    "doc_rows": None,
    "raw_txn": "raw",
    "rejected_txn": "rejected",
    "load_ledger": "load_ledger",
    "dim_customer": "dim_customer",
    "dim_product": "dim_product",
    "dim_payment_method": "dim_payment_method",
    "fact_sales": "fact_sales",
}


def conform(df, schema: T.StructType):
    """Select the schema's columns, in order, cast to its types."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
