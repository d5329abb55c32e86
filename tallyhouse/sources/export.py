"""Writing sales lines as chunked CSV files, and describing what was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schemas import SALES_FIELDS, SALES_TEXT
from tallyhouse.sources.csv_drop import CSV_READ_OPTIONS

HEADER = ",".join(SALES_FIELDS)


def write_csv_chunks(df: DataFrame, path: str, rows_per_file: int = 2000) -> None:
    """Write the 18 sales fields as CSV files of at most ``rows_per_file`` data lines,
    each with a header. NULL is an empty cell; text is written unchanged (no trimming),
    quoted where needed, with quotes doubled."""
    (
        df.select(*SALES_FIELDS)
        # Leaves no empty partition, which would become a file with only a header.
        .hint("rebalance")
        .write.mode("errorifexists")
        .option("header", "true")
        .option("escape", '"')
        .option("maxRecordsPerFile", rows_per_file)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def csv_file_report(spark: SparkSession, path: str) -> DataFrame:
    """Per CSV file under ``path``: its name, number of data lines and whether its first
    line is the 18 field names in order."""
    records = spark.read.schema(SALES_TEXT).options(**CSV_READ_OPTIONS | {"header": "false"}).csv(path)
    lines = records.select(
        F.struct(*SALES_FIELDS).alias("value"), F.col("_metadata.file_name").alias("file_name"), F.monotonically_increasing_id().alias("_pos")
    )
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("_lines"), F.min_by("value", "_pos").alias("_first"))
    header_ok = F.concat_ws(",", *[F.col(f"_first.{f}") for f in SALES_FIELDS]) == F.lit(HEADER)
    return per_file.select(
        "file_name",
        (F.col("_lines") - F.when(header_ok, F.lit(1)).otherwise(F.lit(0))).cast("long").alias("data_lines"),
        header_ok.alias("header_ok"),
    )
