"""Helpers for the `synced` flag on staged rows. A null flag counts as pending."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from ledgerflow.model.tables import TIME


def is_synced() -> Column:
    return expr("synced IS TRUE")


def is_pending() -> Column:
    return expr("synced IS NOT TRUE")


def mark_pending(df: DataFrame) -> DataFrame:
    return df.withColumns({"synced": lit(False), "sync_date": lit(None).cast(TIME)})


def mark_synced(df: DataFrame, is_accepted: Column, synced_at: Column) -> DataFrame:
    """Set `synced` and `sync_date` on accepted rows. Other rows keep their values, including nulls."""
    updates = {"synced": lit(True), "sync_date": synced_at}
    return df.withColumns(
        {
            name: when(is_accepted, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )
