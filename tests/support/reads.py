"""Track which Parquet files a job asks Spark to read."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql import DataFrameReader


@contextmanager
def files_read() -> Iterator[dict[Path, int]]:
    """Yield a dict that records the row count of every Parquet file under the paths passed to the reader."""
    original_read = DataFrameReader.parquet
    row_counts = {}

    def tracking_read(self, *paths, **options):
        for path in (Path(path.removeprefix("file:")) for path in paths):
            files = [path] if path.is_file() else path.rglob("*.parquet")
            row_counts.update({file: pq.read_metadata(file).num_rows for file in files})
        return original_read(self, *paths, **options)

    with patch.object(DataFrameReader, "parquet", tracking_read):
        yield row_counts
