"""Views of the staging tables shared by jobs and reports."""

from pyspark.sql import DataFrame

from ledgerflow.model.entities import Entity, Frames
from ledgerflow.operators.frames import union_all
from ledgerflow.operators.keyed import latest_per_key


def latest_rows(staged_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the most recently staged row for each business key."""
    return latest_per_key(staged_df, entity.staged_key, "id")


def union_staging_tables(staging: Frames, keep: tuple[str, ...] = ()) -> DataFrame:
    """Union staging tables into a common schema. `posted_as` and `sage_id` identify a row in receiver responses."""
    return union_all(
        df.selectExpr(
            f"'{entity.name}' AS entity",
            "id",
            f"CAST({entity.staged_key} AS string) AS business_key",
            f"CAST({entity.parent_key or 'NULL'} AS string) AS parent_key",
            f"'{entity.posted_as}' AS posted_as",
            f"{entity.posted_key} AS sage_id",
            f"{entity.staged_amount} AS amount",
            "synced",
            "sync_date",
            *keep,
        )
        for entity, df in staging.items()
    )
