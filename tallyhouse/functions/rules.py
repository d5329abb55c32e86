"""The eight validity rules of a sales record, in priority order.

A row is rejected with the reason of the first rule it breaks. The reason strings are
stored in the rejected table and must stay exactly as written.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rejection reasons, in rule priority order.
REJECTION_REASONS = [
    "Invalid purchase hour",
    "Invalid discount percentage",
    "Invalid quantity",
    "Invalid original price",
    "Invalid final price",
    "Purchase amount mismatch",
    "Invalid weekend flag",
    "Invalid black friday flag",
]

AMOUNT_TOLERANCE = Decimal("0.01")


def validity_rules(missing: str = "reject") -> list[tuple[str, Column]]:
    """(reason, breaks) pairs. With missing='reject', a NULL discount, a NULL input to
    the amount check and NULL flags break their rule, as blank source cells always
    did; with missing='pass' every comparison with NULL passes (plain SQL logic)."""
    if missing not in ("reject", "pass"):
        raise ValueError("missing must be 'reject' or 'pass'")
    null_breaks = F.lit(missing == "reject")
    hour = F.col("purchase_hour")
    discount = F.col("discount_pct")
    quantity = F.col("quantity")
    final = F.col("final_price")
    amount = F.col("purchase_amount")
    gap = F.abs(amount - final * quantity)
    return [
        (REJECTION_REASONS[0], ~hour.between(0, 23)),
        (REJECTION_REASONS[1], F.coalesce(~discount.between(0, 100), null_breaks)),
        (REJECTION_REASONS[2], quantity <= F.lit(0)),
        (REJECTION_REASONS[3], F.col("original_price") <= F.lit(0)),
        (REJECTION_REASONS[4], final <= F.lit(0)),
        (REJECTION_REASONS[5], F.coalesce(gap > F.lit(AMOUNT_TOLERANCE), null_breaks)),
        (REJECTION_REASONS[6], F.coalesce(~F.col("is_weekend").isin(0, 1), null_breaks)),
        (REJECTION_REASONS[7], F.coalesce(~F.col("is_black_friday").isin(0, 1), null_breaks)),
    ]


def first_broken_rule(rules: list[tuple[str, Column]] | None = None, missing: str = "reject") -> Column:
    """Reason of the first rule the row breaks, or NULL when it breaks none.

    Callers may pass extra rules appended to ``validity_rules()``; order decides
    priority.
    """
    chosen = rules if rules is not None else validity_rules(missing)
    return F.coalesce(*[F.when(breaks, F.lit(reason)) for reason, breaks in chosen])
