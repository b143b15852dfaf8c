"""Parquet tables with atomic, crash-safe writes.

Each write goes to a new directory and is committed only once Spark adds the ``_SUCCESS`` marker.
Files are never overwritten or deleted, so readers never see partial writes, and uncommitted output
from interrupted runs is ignored. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_COMMITTED_PART_PATTERN = re.compile(
    r"(?P<path>.*/part-(?P<number>[0-9]+)-[0-9a-f]{32})/_SUCCESS"
)
_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and fully qualified path for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(path)


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """List the paths under ``base_dir`` that match a glob pattern, on any file system that Spark can read."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{base_dir}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(glob_path) or ()
    )


class PartTable:
    """An append-only table of numbered parts. Writing an existing part number is a no-op."""

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        if _GLOB_METACHAR_PATTERN.search(str(table_dir)):
            raise ValueError(
                f"Spark would read the folder name {table_dir} as a pattern"
            )
        self.spark = spark
        # Use an absolute path, because a catalog resolves relative paths against its warehouse directory.
        self.folder = _resolve_hadoop_path(spark, str(table_dir))[1].toString()
        self.parts: dict[int, str] = {}
        self._schema = None
        for marker_path in glob_paths(spark, self.folder, "part-*/_SUCCESS"):
            if part_match := _COMMITTED_PART_PATTERN.fullmatch(marker_path):
                self.parts.setdefault(int(part_match["number"]), part_match["path"])

    @property
    def last(self) -> int:
        """The highest committed part number, or -1 if there are no parts."""
        return max(self.parts, default=-1)

    def new_path(self, number: int) -> str:
        """Return a unique directory path that becomes part ``number`` once a write to it commits."""
        return f"{self.folder}/part-{number:08d}-{uuid.uuid4().hex}"

    def write(
        self, number: int, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        if number in self.parts:
            return
        path = self.new_path(number)
        rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            path, partitionBy=list(partition_by) or None
        )
        self.parts[number] = path
        self._schema = rows.schema

    def append(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``rows`` as the next part and read it back."""
        self.write(self.last + 1, rows, partition_by)
        return self.read([self.last])

    def read(self, part_numbers: Iterable[int] | None = None) -> DataFrame:
        """Read the given parts, or all parts by default."""
        if not self.parts:
            raise FileNotFoundError(f"nothing has been stored in {self.folder}")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        df = reader.parquet(
            *[
                self.parts[number]
                for number in (self.parts if part_numbers is None else part_numbers)
            ]
        )
        self._schema = df.schema
        return df

    def before(self, number: int) -> DataFrame:
        """Read all parts numbered lower than ``number``."""
        return self.read(part for part in self.parts if part < number)


def overwrite_table(rows: DataFrame, table_dir: str) -> DataFrame:
    """Write ``rows`` to ``table_dir`` as a snapshot that supersedes earlier ones, and read it back."""
    return PartTable(rows.sparkSession, table_dir).append(rows)


def read_stored_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the latest snapshot that ``overwrite_table`` wrote to ``table_dir``."""
    table = PartTable(spark, table_dir)
    return table.read([table.last])
