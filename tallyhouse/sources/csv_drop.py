"""The CSV upload area: objects of sales lines with a header, loaded once each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.schemas import SALES_FIELDS, SALES_TEXT


def qualified_folder(spark: SparkSession, path: str) -> str:
    """The folder as a fully qualified URI ending in '/'."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/") + "/"


def read_csv_drop(spark: SparkSession, path: str) -> DataFrame:
    """Every data line of every object under ``path`` whose name ends in '.csv'.

    Columns bind by position to the 18 sales fields whatever the header says; cells
    come back as written (no trimming), an empty cell is NULL. ``object_key`` is the
    object's path below ``path`` and ``line_no`` the 1-based data line within it.
    Header-only and empty objects add nothing; names ending '.CSV' or '.csv.tmp' are
    not CSV objects.

    Line numbers come from the scan order: within one input split rows are read in
    file order, so a row's number is its position in its split plus the rows of the
    file's earlier splits. Only one row per split is aggregated to get those offsets.
    """
    scan = (
        spark.read.schema(SALES_TEXT)
        .options(**CSV_READ_OPTIONS)
        .option("recursiveFileLookup", "true")
        .csv(path)
    )
    return number_lines(
        scan.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block")),
        qualified_folder(spark, path),
    )


# How CSV objects are parsed: header skipped, columns bound by position, cells kept
# exactly as written, only names ending in lower-case '.csv'.
CSV_READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Quotes within a cell are doubled, and a quoted cell may hold line breaks. So one task
    # reads a file whole; uploaded objects are small.
    "escape": '"',
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "pathGlobFilter": "*.csv",
}


def number_lines(scan: DataFrame, root: str) -> DataFrame:
    """(object_key, line_no, 18 fields) from a CSV scan carrying ``_file`` and
    ``_block`` (file path and split start). Must be applied directly on the scan, so
    that the row ids follow the read order."""
    tagged = scan.select(*SALES_FIELDS, "_file", "_block", F.monotonically_increasing_id().alias("_mono"))
    blocks = tagged.groupBy("_file", "_block").agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_file", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    lines = tagged.join(blocks, on=["_file", "_block"])
    relative = F.when(F.col("_file").startswith(root), F.expr(f"substring(_file, {len(root) + 1})")).otherwise(F.col("_file"))
    # File paths are URIs: undo percent-escapes, keeping a literal '+' as it is.
    key = F.url_decode(F.regexp_replace(relative, r"\+", "%2B"))
    return lines.select(
        key.alias("object_key"),
        (F.col("_before") + F.col("_mono") - F.col("_first") + F.lit(1)).cast("long").alias("line_no"),
        *SALES_FIELDS,
    )


def csv_lines(drop_rows: DataFrame) -> DataFrame:
    """Lines of CSV objects only: keys ending in lower-case '.csv'."""
    return drop_rows.where(F.col("object_key").endswith(".csv"))


def unconsumed_objects(drop_rows: DataFrame, ledger: DataFrame, source: str = "csv") -> DataFrame:
    """CSV objects not yet recorded as loaded, with their line counts.

    Keys compare exactly; a key recorded once or several times is excluded.
    """
    loaded = ledger.where(F.col("source") == F.lit(source)).select("object_key").distinct()
    counts = csv_lines(drop_rows).groupBy("object_key").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.join(loaded, on="object_key", how="left_anti")


def unconsumed_lines(drop_rows: DataFrame, ledger: DataFrame, source: str = "csv") -> DataFrame:
    """Lines of the CSV objects not yet recorded as loaded."""
    loaded = ledger.where(F.col("source") == F.lit(source)).select("object_key").distinct()
    return csv_lines(drop_rows).join(loaded, on="object_key", how="left_anti")
