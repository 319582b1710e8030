"""Read tables from a data directory, where each table is a Parquet file or directory named `<table>.parquet`.

A data directory may also contain a store and a published extract. Tables found there are read from
their latest versions, so reports see live staging and the live request log without an export.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.model.entities import ENTITIES, Entity, Frames
from ledgerflow.model.tables import Table
from ledgerflow.sources.folders import Folder, list_input_files, parquet_columns
from ledgerflow.sources.store import Store


class MissingColumnsError(ValueError):
    """Raised when an input is missing a column declared in its table schema."""


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def extract_store(spark: SparkSession, data_dir: str) -> Store:
    """Return the store for accounting extracts. It is separate from staging, which may have an active writer."""
    return Store(spark, f"{data_dir}/extract")


def has_table(spark: SparkSession, data_dir: str, table: Table) -> bool:
    stores = (Store(spark, data_dir), extract_store(spark, data_dir))
    return Folder(spark, table_path(data_dir, table)).exists() or any(
        store.latest().has(table) for store in stores
    )


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    snapshot = Store(spark, data_dir).latest()
    return (
        snapshot.read(table)
        if snapshot.has(table)
        else read_input(spark, data_dir, table)
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from an upstream system. Raises on a missing column, which would otherwise be read as nulls."""
    snapshot = extract_store(spark, data_dir).latest()
    if snapshot.has(table):
        return snapshot.read(table)
    df = spark.read.schema(table.ddl).parquet(table_path(data_dir, table))
    for path in list_input_files(df)[:1]:
        require_columns(parquet_columns(spark, path), table, path)
    return df


def require_columns(columns: Iterable[str], table: Table, location: str) -> None:
    present = {name.lower() for name in columns}
    missing = [name for name in table.columns if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{table.name} at {location} lacks the declared columns: {', '.join(missing)}"
        )


def read_sources(
    spark: SparkSession, data_dir: str, entities: Iterable[Entity] = ENTITIES
) -> Frames:
    return {entity: read_input(spark, data_dir, entity.source) for entity in entities}


def read_feeds(
    spark: SparkSession, data_dir: str, entities: Iterable[Entity] = ENTITIES
) -> Frames:
    return {entity: read_input(spark, data_dir, entity.feed) for entity in entities}


def read_staging(
    spark: SparkSession, data_dir: str, entities: Iterable[Entity] = ENTITIES
) -> Frames:
    return {entity: read_table(spark, data_dir, entity.staged) for entity in entities}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path`, which must not exist yet, and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
