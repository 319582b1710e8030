"""Column expressions for the settlement status of staged due dates."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, greatest, lit, when

from ledgerflow.model.entities import MAX_DAYS_OVERDUE, SETTLED_STATUS


def is_settled() -> Column:
    return col("status_regle").eqNullSafe(SETTLED_STATUS)


def paid_amount() -> Column:
    return coalesce("montant_regle", lit(0))


def paid_on() -> Column:
    """Return the payment date, falling back to the due date if it is null."""
    return coalesce("date_regle", "due_date")


def open_amount() -> Column:
    """Return the outstanding balance, which is zero once settled and never negative."""
    return when(is_settled(), 0).otherwise(
        greatest(col("amount") - paid_amount(), lit(0))
    )


def days_late() -> Column:
    """Return the days from due date to payment: negative if paid early, null without a payment date."""
    return datediff("date_regle", "due_date")


def is_late() -> Column:
    """Return true unless the due date was settled within the overdue limit. Never null."""
    return ~(is_settled() & (days_late() <= MAX_DAYS_OVERDUE)).eqNullSafe(True)
