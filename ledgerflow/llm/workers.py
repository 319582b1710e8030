"""Run this package's vectorised code on the executors, in batches bounded by byte size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

import ledgerflow
from ledgerflow.llm.arrays import slice_by_size
from ledgerflow.sources.folders import Folder
from ledgerflow.sources.scratch import application_folder

# Working memory is a small multiple of this, regardless of how many rows Spark puts in a batch.
BATCH_BYTES = 2 << 20
# Per-row overhead added to the text size, so that batches of very short texts also have a bounded row count.
_ROW_BYTES = 256
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors. Call this before running any of its code in a task.

    Also lowers the Arrow batch size limit, unless the session already sets one. Each batch is buffered
    several times off-heap, in the JVM and in Python, and text data fills Spark's default of 64 MB.
    """
    _ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 4 * BATCH_BYTES)


def sanitised_text() -> Column:
    """Return the `text` column used by all operators: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def map_texts(
    spark: SparkSession, batch_fn: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `batch_fn` to arrays of complete texts as an Arrow UDF. Only the `text` column is sent to Python."""
    prepare_workers(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(batch_fn, iter_text_batches(texts))

    return arrow_udf(process_batches, result_type)(sanitised_text())


def iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Split `texts` into consecutive batches of about `BATCH_BYTES`. An oversized text gets its own batch."""
    return slice_by_size(
        texts, pc.binary_length(texts).to_numpy() + np.int64(_ROW_BYTES), BATCH_BYTES
    )


def _ship_package(spark: SparkSession) -> None:
    """Make the package importable on the executors. No-op if it was submitted as a zip through `--py-files`."""
    sc = spark.sparkContext
    package_dir = Path(ledgerflow.__file__).parent
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, application_folder(spark))
        zip_name = f"ledgerflow-{uuid.uuid4().hex}.zip"
        folder.publish(zip_name, buffer.getvalue())
        sc.addPyFile(f"{folder.full_path()}/{zip_name}")
        _shipped_app_ids.add(sc.applicationId)
