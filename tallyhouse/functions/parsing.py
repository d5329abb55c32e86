"""Parsing of source text into typed values, all as JVM-side column expressions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.schemas import DECIMAL


def blank_to_null(text: Column) -> Column:
    """An empty cell is a missing value."""
    return F.when(text != F.lit(""), text)


def parse_decimal(text: Column) -> Column:
    """Decimal to 4 places, or NULL when the text is not a number."""
    return text.try_cast(DECIMAL)


def truncate_whole(text: Column) -> Column:
    """Whole number with the fraction cut off toward zero ('10.9' -> 10, '-1.5' -> -1)."""
    return text.try_cast("decimal(38,10)").try_cast("bigint")


def parse_timestamp(text: Column) -> Column:
    """Instant of a purchase date written as 'YYYY-MM-DD' (midnight UTC),
    'YYYY-MM-DD HH:MM:SS' (UTC) or an ISO date-time with an offset (Z, +05, +0530 or +05:30),
    with or without seconds and a fraction of up to nine digits.

    Texts without an offset get an explicit '+0000', so the result does not depend on
    the session time zone. Any other form gives NULL.
    """
    utc = F.concat(text, F.lit(" +0000"))
    return F.coalesce(
        F.try_to_timestamp(utc, F.lit("yyyy-MM-dd Z")),
        F.try_to_timestamp(utc, F.lit("yyyy-MM-dd HH:mm:ss Z")),
        *[F.try_to_timestamp(text, F.lit(f"yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]{offset}")) for offset in ("XXX", "XX", "X")],
    )


def json_fields_type(fields: list[str]) -> T.StructType:
    return T.StructType(
        [T.StructField(f, T.StringType()) for f in fields] + [T.StructField(f + "__kind", T.StringType()) for f in fields]
    )


def json_fields(body: Column, fields: list[str]) -> Column:
    """Top-level fields of a JSON object, each as its text and its token kind.

    Gives a struct with ``<field>`` and ``<field>__kind`` per field. A JSON string gives
    its decoded value; a number its literal text exactly as written ('2.0', '1e3'),
    which Spark's JSON functions would rewrite; NaN/Infinity give their text with kind
    'nan'; JSON null gives NULL with kind 'null'; a missing field gives NULL with kind
    'missing'. Bodies are parsed once each, in Arrow batches.
    """
    out_type = json_fields_type(fields)
    names = list(fields)

    # Everything the UDF uses is defined inside it, so it ships to Python workers by
    # value and needs nothing installed there beyond the standard library and pandas.
    @F.pandas_udf(out_type)
    def extract(bodies: pd.Series) -> pd.DataFrame:
        import json as _json

        import pandas as _pd

        class Number(str):
            """A JSON number, kept as the literal text it was written as."""

        class Constant(str):
            """NaN, Infinity or -Infinity, kept as written."""

        decoder = _json.JSONDecoder(parse_float=Number, parse_int=Number, parse_constant=Constant)
        missing = object()
        kinds = {str: "string", Number: "number", Constant: "nan", type(None): "null", object: "missing"}

        def decode(body):
            try:
                doc = decoder.decode(body) if body is not None else None
            except ValueError:
                return {}
            return doc if isinstance(doc, dict) else {}

        def text(v):
            if v is None or v is missing:
                return None
            if not isinstance(v, str):
                return _json.dumps(v)
            # Half a surrogate pair is no character; it becomes a replacement mark.
            return v if v.isascii() else v.encode("utf-16", "surrogatepass").decode("utf-16", "replace")

        docs = [decode(b) for b in bodies]
        cols = {}
        for f in names:
            values = [d.get(f, missing) for d in docs]
            cols[f] = [text(v) for v in values]
            cols[f + "__kind"] = [kinds.get(type(v), "other") for v in values]
        return _pd.DataFrame({f: cols[f] for f in [*names, *[n + "__kind" for n in names]]})

    # Marked as changing from call to call, so that Spark doesn't repeat it in a filter.
    return extract.asNondeterministic()(body)
