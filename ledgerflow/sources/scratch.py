"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources.folders import Folder, list_input_files

_SCOPE_PROPERTY = "ledgerflow.scratch"
_application_folders: dict[tuple[str, str], str] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the ledgerflow directory shared by all executors. Falls back to a default only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can read and write."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/ledgerflow"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique default output path. Its contents persist after the application exits."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_temp_folder(spark: SparkSession) -> str:
    """Return a unique path for temporary files that are deleted when the application exits."""
    return f"{application_folder(spark)}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and store it as Parquet for the lifetime of the application or `scratch_scope`.

    This truncates the lineage in a way that survives executor loss. Compared with `checkpoint()`,
    later reads benefit from column pruning, and the planner knows the actual size of the result
    when deciding whether to use a broadcast join.
    """
    spark = df.sparkSession
    scratch_dir = spark.sparkContext.getLocalProperty(
        _SCOPE_PROPERTY
    ) or application_folder(spark)
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_in_chunks(df: DataFrame, files: int) -> list[DataFrame]:
    """Materialize `df` and split it into DataFrames that each read a disjoint set of up to `files` files."""
    paths = list_input_files(materialize(df))
    return [
        df.sparkSession.read.schema(df.schema).parquet(*chunk)
        for chunk in batched(paths, files)
    ]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context on exit, so a long-running service does not fill the disk."""
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(_SCOPE_PROPERTY)
    with Folder(spark, shared_folder(spark)).temporary_child() as scratch_dir:
        sc.setLocalProperty(_SCOPE_PROPERTY, scratch_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, previous_dir)


def application_folder(spark: SparkSession) -> str:
    """Return this application's shared scratch directory, which is deleted when the application exits."""
    root = shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = Folder(spark, root).child_until_exit()
    return _application_folders[cache_key]
