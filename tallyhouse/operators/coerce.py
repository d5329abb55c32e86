"""Coercion of source text to the raw sales schema.

Both coercions run in two projections, so that each value is parsed once: the first gives
each field its typed value, the second looks for values that cannot be used, and
``bad_field`` names the first such field in file column order. Well-formed rows have
``bad_field`` NULL; the others are set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import (
    blank_to_null,
    json_fields,
    parse_decimal,
    parse_timestamp,
    truncate_whole,
)
from tallyhouse.schemas import (
    DECIMAL,
    DECIMAL_FIELDS,
    DOCUMENT_INTEGER_FIELDS,
    SALES_FIELDS,
    TEXT_FIELDS,
)

# Text fields a record cannot do without.
REQUIRED_TEXT = ("transaction_id", "payment_method")


def _first_bad(flags: dict[str, Column]) -> Column:
    return F.coalesce(*[F.when(flags[f], F.lit(f)) for f in SALES_FIELDS])


def coerce_csv_lines(lines: DataFrame) -> DataFrame:
    """CSV lines (object_key, line_no and the 18 fields as text) with typed fields and
    ``bad_field``.

    Text stays as written; an empty cell is NULL. Numeric cells become decimals to 4
    places, fractions kept ('10.9' stays 10.9). The hour must be a whole number and the
    date one of the accepted forms. A line is malformed when transaction id, payment
    method, date or hour is blank, or a non-blank number, hour or date does not parse.
    """
    typed: dict[str, Column] = {}
    given: dict[str, Column] = {}
    bad: dict[str, Column] = {}
    for f in SALES_FIELDS:
        text = blank_to_null(F.col(f))
        if f in TEXT_FIELDS:
            typed[f] = text
            bad[f] = F.col(f).isNull() if f in REQUIRED_TEXT else F.lit(False)
        elif f in DECIMAL_FIELDS:
            typed[f] = parse_decimal(text)
            given["_given_" + f] = text.isNotNull()
            bad[f] = F.col("_given_" + f) & F.col(f).isNull()
        else:
            typed[f] = text.try_cast("int") if f == "purchase_hour" else parse_timestamp(text)
            bad[f] = F.col(f).isNull()
    keep = [c for c in lines.columns if c not in SALES_FIELDS]
    parsed = lines.select(*keep, *[c.alias(name) for name, c in (typed | given).items()])
    return parsed.select(*keep, *SALES_FIELDS, _first_bad(bad).alias("bad_field"))


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt evenly to the session's shuffle partitions: a few large files would
    otherwise leave the parsing of documents to a few cores."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def document_fields(docs: DataFrame, evenly: bool = True) -> DataFrame:
    """Per document, each of the 18 sales fields as text plus its JSON token kind. With
    ``evenly``, documents are dealt to all cores before they are parsed.

    Adds ``<field>`` (text as read_document_export gives it) and ``<field>__kind``.
    A JSON string gives its value unchanged, a number its literal text as written,
    NaN gives 'NaN', and a missing field or JSON null gives NULL.
    """
    keep = [c for c in docs.columns if c != "body"]
    parsed = (spread(docs) if evenly else docs).select(*keep, json_fields(F.col("body"), SALES_FIELDS).alias("_json"))
    return parsed.select(*keep, "_json.*")


def coerce_documents(docs: DataFrame, evenly: bool = True) -> DataFrame:
    """Exported documents (doc_oid, exported_at, body) with typed fields and ``bad_field``.

    Text fields keep their value; NaN or null text is NULL. Prices and the amount become
    decimals to 4 places, NaN being NULL. Discount, quantity, hour and both flags are
    cut to whole numbers toward zero. A document is malformed when a field is missing,
    transaction id, payment method or date is null or NaN, a whole-number field is
    null or NaN, or a value does not parse.
    """
    fields = document_fields(docs, evenly)
    typed: dict[str, Column] = {}
    bad: dict[str, Column] = {}
    for f in SALES_FIELDS:
        text, kind = F.col(f), F.col(f + "__kind")
        missing = kind == F.lit("missing")
        absent = kind.isin("missing", "null", "nan")
        if f in TEXT_FIELDS:
            typed[f] = F.when(~absent, text)
            bad[f] = absent if f in REQUIRED_TEXT else missing
        elif f in DOCUMENT_INTEGER_FIELDS:
            whole = truncate_whole(text)
            typed[f] = whole.try_cast("int") if f == "purchase_hour" else whole.try_cast(DECIMAL)
            bad[f] = absent | F.col(f).isNull()
        elif f in DECIMAL_FIELDS:
            typed[f] = F.when(~absent, parse_decimal(text))
            bad[f] = missing | (~absent & F.col(f).isNull())
        else:
            typed[f] = F.when(~absent, parse_timestamp(text))
            bad[f] = absent | F.col(f).isNull()
    keep = [c for c in docs.columns if c != "body"]
    parsed = fields.select(*keep, *[typed[f].alias(f) for f in SALES_FIELDS], *[f + "__kind" for f in SALES_FIELDS])
    return parsed.select(*keep, *SALES_FIELDS, _first_bad(bad).alias("bad_field"))


def well_formed(coerced: DataFrame) -> DataFrame:
    return coerced.where(F.col("bad_field").isNull()).drop("bad_field")


def malformed(coerced: DataFrame) -> DataFrame:
    return coerced.where(F.col("bad_field").isNotNull())
