"""Small helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames as in `union_all`, prepending a `label_col` column that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def create_values_df(spark: SparkSession, col_name: str, values: list) -> DataFrame:
    """Create a DataFrame with one row per value. Union it in before aggregating to include groups with no data."""
    return spark.range(1, numPartitions=1).select(explode(lit(values)).alias(col_name))


def with_column_evaluated_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated once per row.

    The optimiser inlines a regular column's expression into every filter that uses it, but it never
    pushes a filter below the generator that produces its input.
    """
    return df.withColumn(col_name, explode(array(expr)))
