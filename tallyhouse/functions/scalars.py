"""Derived values used by the marts, reports and checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def discount_type(pct: Column) -> Column:
    """'DISCOUNT' when the discount is above zero, else 'NO_DISCOUNT' (NULL included)."""
    return F.when(pct > F.lit(0), F.lit("DISCOUNT")).otherwise(F.lit("NO_DISCOUNT"))


def amount_gap(amount: Column, price: Column, quantity: Column) -> Column:
    """|amount - price x quantity|, in exact decimal arithmetic; NULL if any input is."""
    return F.abs(amount - price * quantity)


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, whatever the session time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant."""
    return F.to_date(utc_wall_clock(ts))


def weekday_name(ts: Column) -> Column:
    """Full English weekday name of an instant in UTC, without padding ('Friday')."""
    return F.date_format(utc_wall_clock(ts), "EEEE")


def whole_units(total: Column) -> Column:
    """NULL as 0, then rounded half away from zero to a 64-bit whole number (2.5 -> 3)."""
    return F.round(F.coalesce(total, F.lit(0))).cast("long")


def exact_double(total: Column) -> Column:
    """An exact decimal result handed out as a double."""
    return total.cast("double")
