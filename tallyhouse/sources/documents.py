"""The exported document collection: one flat JSON sales document per row."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import blank_to_null, json_fields
from tallyhouse.operators.coerce import document_fields
from tallyhouse.schemas import DECIMAL_FIELDS, SALES_FIELDS


def read_document_export(docs: DataFrame, *also: str) -> DataFrame:
    """Each document's id and the 18 sales fields picked by exact name, as text.

    A JSON string gives its value unchanged, a number its literal text ('2.0' stays
    '2.0'), NaN gives 'NaN', a missing field or JSON null gives NULL. Other fields
    (channel, note, ...) are ignored. ``also`` names further columns of ``docs`` to keep.
    """
    return document_fields(docs).select("doc_oid", *also, *SALES_FIELDS)


def read_document_lines(spark: SparkSession, path: str) -> DataFrame:
    """A JSON-lines export (one document per line, as a document store exports it) as
    (doc_oid, exported_at, body): the id is the ``_id`` (or ``{"$oid": ...}``) value and
    the export time the file's modification time."""
    lines = spark.read.text(path).select(
        F.col("value").alias("body"), F.col("_metadata.file_modification_time").alias("exported_at")
    )
    # Exports write blank numbers as NaN, on which Spark's own JSON functions give up.
    lines = lines.select("*", json_fields(F.col("body"), ["_id"]).alias("_json"))
    oid = F.coalesce(F.get_json_object("_json._id", "$.$oid"), "_json._id")
    return lines.select(oid.alias("doc_oid"), "exported_at", "body")


def _json_cell(name: str) -> Column:
    """A CSV cell as a JSON value: numbers of numeric fields as numbers, a blank cell as
    NaN, anything else as text exactly as written."""
    cell = F.col(name)
    text = F.to_json(F.array(cell))
    value = F.substring(text, F.lit(2), F.length(text) - 2)
    if name in DECIMAL_FIELDS or name == "purchase_hour":
        number = F.regexp_replace(F.trim(cell), r"^\+", "")
        number = F.regexp_replace(number, r"^(-?)0+(?=[0-9])", "$1")
        number = F.regexp_replace(number, r"^(-?)(?=\.)", "$10")
        number = F.regexp_replace(number, r"\.(?=$|[eE])", "")
        value = F.when(cell.rlike(r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$"), number).otherwise(value)
    return F.when(blank_to_null(cell).isNull(), F.lit("NaN")).otherwise(value)


def csv_to_documents(lines: DataFrame, destination: str) -> None:
    """Write CSV sales lines as JSON documents, one per line, malformed lines included:
    an ``_id`` of 24 hex digits and the 18 sales fields by name. ``destination`` must
    not exist."""
    batch = uuid.uuid4().hex[:8]
    oid = F.concat(F.lit(batch), F.lpad(F.hex(F.monotonically_increasing_id()), 16, "0"))
    fields = [F.concat(F.lit(f', "{name}": '), _json_cell(name)) for name in SALES_FIELDS]
    body = F.concat(F.lit('{"_id": "'), oid, F.lit('"'), *fields, F.lit("}"))
    lines.select(body.alias("value")).write.mode("errorifexists").text(destination)
