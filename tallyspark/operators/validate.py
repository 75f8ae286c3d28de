"""Validity rules of the staging table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.schema import ALLOWED_PAYMENTS


def required_ranges_ok() -> Column:
    """A date, quantity > 0, unit_price >= 0 and total >= 0; NULL fails."""
    return F.coalesce(
        F.col("date").isNotNull()
        & (F.col("quantity") > 0)
        & (F.col("unit_price") >= 0)
        & (F.col("total") >= 0),
        F.lit(False),
    )


def payment_allowed(c: Column | None = None) -> Column:
    """Payment is exactly one of the allowed names (case-sensitive)."""
    c = F.col("payment") if c is None else c
    return F.coalesce(c.isin(*ALLOWED_PAYMENTS), F.lit(False))


def is_valid() -> Column:
    return required_ranges_ok() & payment_allowed()


#: What ``reject_reason`` can name, in the order of its checks.
REJECT_REASONS = ("date", "quantity", "unit_price", "total", "payment")


def reject_reason() -> Column:
    """First validity rule a typed row breaks, or NULL when it passes."""
    return (
        F.when(F.col("date").isNull(), F.lit("date"))
        .when(~F.coalesce(F.col("quantity") > 0, F.lit(False)), F.lit("quantity"))
        .when(~F.coalesce(F.col("unit_price") >= 0, F.lit(False)), F.lit("unit_price"))
        .when(~F.coalesce(F.col("total") >= 0, F.lit(False)), F.lit("total"))
        .when(~payment_allowed(), F.lit("payment"))
    )
