"""File utilities that work on any file system Spark is configured to access."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_PATH = "org.apache.hadoop.fs.Path"
_TOP_LEVEL_FIELD = re.compile(
    r"^  (?:optional|required|repeated) \S+ ([^\s;]+)", re.MULTILINE
)


def plain_path(uri: str) -> str:
    """Normalize a file URI reported by Spark to the form used by Spark readers and store manifests."""
    return unquote(uri).replace(":///", ":/", 1)


def list_input_files(df: DataFrame) -> list[str]:
    return sorted(map(plain_path, df.inputFiles()))


def parquet_columns(spark: SparkSession, path: str) -> list[str]:
    """Read the column names from a Parquet footer. Unlike schema inference, this does not trigger a Spark job."""
    input_file_class = _java_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    file = input_file_class.fromPath(
        _java_class(spark, _PATH)(path), spark._jsc.hadoopConfiguration()
    )
    with closing(
        _java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open(file)
    ) as reader:
        return _TOP_LEVEL_FIELD.findall(reader.getFileMetaData().getSchema().toString())


@dataclass(frozen=True)
class Folder:
    """A directory on a local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        return self.holds("")

    def holds(self, name: str) -> bool:
        fs, path = self._resolve(name)
        return fs.exists(path)

    def full_path(self) -> str:
        """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
        fs, path = self._resolve("")
        return fs.makeQualified(path).toString()

    def matching(self, pattern: str) -> list[str]:
        fs, path = self._resolve(pattern)
        return [status.getPath().toString() for status in fs.globStatus(path) or []]

    def create(self) -> None:
        fs, path = self._resolve("")
        fs.mkdirs(path)

    def read_text(self, name: str) -> str:
        fs, path = self._resolve(name)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        fs, temp_path = self._resolve(f"_draft-{uuid.uuid4().hex}")
        _, target_path = self._resolve(name)
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def child_until_exit(self) -> str:
        """Create a uniquely named subdirectory that is deleted when the Spark application exits."""
        name = f"scratch-{uuid.uuid4().hex}"
        fs, path = self._resolve(name)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return f"{self.path}/{name}"

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        name = f"scratch-{uuid.uuid4().hex}"
        fs, path = self._resolve(name)
        fs.mkdirs(path)
        try:
            yield f"{self.path}/{name}"
        finally:
            fs.delete(path, True)

    def _resolve(self, name: str):
        path = _java_class(self.spark, _PATH)(f"{self.path}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def _java_class(spark: SparkSession, name: str):
    """Look up a class by its fully qualified name, which takes one JVM call instead of one per package."""
    return getattr(spark._jvm, name)
