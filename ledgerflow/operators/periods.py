"""Rollups of monthly aggregates to yearly and grand totals."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import array, date_format, explode, lit

from ledgerflow.operators.frames import create_values_df, union_all

WHOLE_PERIOD = "all"


def group_by_period(monthly_df: DataFrame) -> GroupedData:
    """Group rows by `period` ('yyyy-MM', 'yyyy' and 'all'), derived from the date column `month`.

    Unlike `rollup`, this triples the monthly rows rather than the raw ones. It adds one row of nulls to
    'all', so that the grand total group exists even when the input is empty.
    """
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit(WHOLE_PERIOD)
    )
    placeholder_df = create_values_df(monthly_df.sparkSession, "period", [WHOLE_PERIOD])
    return union_all(
        [monthly_df.withColumn("period", explode(periods)), placeholder_df]
    ).groupBy("period")
