"""Aggregate and format monetary amounts. Amounts stay decimal throughout, so a one-cent tolerance is exact."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_number,
    lit,
    regexp_replace,
    translate,
    when,
)

from ledgerflow.model.tables import TOTAL

# Delivery warns about differences above its tolerance; reconciliation accepts differences below its own.
DELIVERY_TOLERANCE = Decimal("0.01")
RECONCILIATION_TOLERANCE = Decimal("1")

NARROW_NO_BREAK_SPACE = "\N{NARROW NO-BREAK SPACE}"


def zero_if_null(amount: Column | str) -> Column:
    return coalesce(amount, lit(0)).cast(TOTAL)


def total(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are none."""
    return zero_if_null(F.sum(amount))


def sum_if(condition: Column, amount_col: str) -> Column:
    return total(when(condition, col(amount_col)))


def exceeds_delivery_tolerance(difference: Column) -> Column:
    """Check whether instalments differ from the invoice total enough to trigger a delivery warning."""
    return F.abs(difference) > DELIVERY_TOLERANCE


def verdict(difference: Column) -> Column:
    """Return the reconciliation status: 'ok', 'difference', or null if there is nothing to compare."""
    within_tolerance = F.abs(difference) < RECONCILIATION_TOLERANCE
    return when(within_tolerance, "ok").when(~within_tolerance, "difference")


def format_whole_amount(amount: Column) -> Column:
    """Format 1234.50 as '1,235'. Rounds first because `format_number` uses half-even rounding."""
    return format_number(F.round(amount, 0), 0)


def format_french_amount(amount: Column) -> Column:
    """Format 1234.50 as '1 234,5': narrow spaces between thousands, a decimal comma, no trailing zeros."""
    trimmed = regexp_replace(format_number(amount, 2), r"\.00$|0$", "")
    return translate(trimmed, ",.", NARROW_NO_BREAK_SPACE + ",")


def append_currency(text: Column, currency: str) -> Column:
    return concat(text, lit(f" {currency}"))
