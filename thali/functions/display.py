"""Rounding and display text for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(col) -> Column:
    """Round to two decimals, halves away from zero (exact on decimals)."""
    return F.round(F.col(col) if isinstance(col, str) else col, 2)


def exact_mean(values, count=None) -> Column:
    """Mean of a decimal column in an aggregation, or of a sum and its count; NULL without values.

    The quotient keeps 14 decimals, where ``avg`` rounds to four more than its
    input has, so that rounding it once more, or taking its floor, is right.
    """
    total, n = (F.sum(values), F.count(values)) if count is None else (F.col(values), F.col(count))
    return F.try_divide(total.cast("decimal(30,6)"), n)


def inr_millions(total) -> Column:
    """``1234125000.00`` -> ``1,234.13 INR Million``. Rounded before formatting,
    so ``format_number``'s half-even rule never applies."""
    t = F.col(total) if isinstance(total, str) else total
    return F.concat(F.format_number(F.round(t / F.lit(1000000), 2), 2), F.lit(" INR Million"))


def inr_plain(amount) -> Column:
    """``1250`` -> ``1250.00 INR``: two decimals, no thousands separator."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.concat(F.round(a, 2).cast("string"), F.lit(" INR"))


def percent(part, whole, scale: int = 2) -> Column:
    """``100 * part / whole`` as decimal(10,2), NULL when ``whole`` is 0 or NULL."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    # decimal(22,2) operands keep 14 fractional digits in the quotient, so the
    # final half-up rounding to two places sees the exact value.
    ratio = F.try_divide(p.cast("decimal(22,2)") * F.lit(100), w.cast("decimal(22,2)"))
    return F.round(ratio, scale).cast("decimal(10,2)")
