"""I/O helpers for Parquet and small text files on any file system Spark is configured for."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


class StorageDirectory:
    """A directory on HDFS, an object store or the local file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_class(self.path).getFileSystem(
            _get_hadoop_configuration(spark)
        )

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def last_match(self, pattern: str) -> str | None:
        """Return the last name, in sorted order, that matches a glob pattern."""
        statuses = self._files.globStatus(self._at(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        paths = (
            status.getPath().toString()
            for status in self._files.globStatus(self._at(pattern))
        )
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under ``name``."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a file atomically, or return False if it already exists.

        Only one concurrent writer succeeds, provided that rename is atomic and fails on an
        existing target, as on HDFS. A local rename overwrites, so a hard link is used instead.
        """
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._at(name)
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        try:
            if self._files.getUri().getScheme() != "file":
                return self._files.rename(temp_path, target_path)
            os.link(
                *(
                    self._files.pathToFile(path).getPath()
                    for path in (temp_path, target_path)
                )
            )
            return True
        except FileExistsError:
            return False
        finally:
            self._files.delete(temp_path, False)

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    page_rows: int | None = None,
) -> None:
    """Write Parquet to a new path. Float vectors skip dictionary encoding, as values rarely repeat.

    :param page_rows: maximum rows per Parquet page, the smallest unit that a reader can fetch.
    """
    vector_columns = (
        name for name, dtype in df.dtypes if dtype in ("array<float>", "array<double>")
    )
    options = {
        f"parquet.enable.dictionary#{name}.list.element": "false"
        for name in vector_columns
    }
    if page_rows:
        options["parquet.page.row.count.limit"] = page_rows
    df.write.options(**options).partitionBy(*partition_by).parquet(path)


def count_row_groups(spark: SparkSession, file_uri: str) -> int:
    """Return a Parquet file's row group count, which caps its read tasks; 1 for other formats."""
    if not file_uri.endswith(".parquet"):
        return 1
    parquet = spark._jvm.org.apache.parquet.hadoop
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(file_uri))
    input_file = parquet.util.HadoopInputFile.fromPath(
        path, _get_hadoop_configuration(spark)
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRowGroups().size()


def _get_hadoop_configuration(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()
