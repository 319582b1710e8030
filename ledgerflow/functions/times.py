"""TIMESTAMP_NTZ arithmetic. Results are independent of the session and system time zones."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod

from ledgerflow.model.tables import TIME

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal. `lit` alone would interpret the value in the system time zone."""
    return lit(value.isoformat(sep=" ")).cast(TIME)


def to_epoch_micros(col_name: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch."""
    return expr(
        f"({col_name} - TIMESTAMP_NTZ '1970-01-01 00:00:00') DIV INTERVAL '0.000001' SECOND"
    )


def floor_to_multiple(value: Column, step: Column | int) -> Column:
    """Round an integer down to a multiple of `step`. Negative values round towards negative infinity."""
    return value - pmod(value, lit(step))
