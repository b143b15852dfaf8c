"""Versioned tables partitioned by id range (block), so batch cost scales with the affected partitions.

Ids increase over time, so a batch affects few blocks regardless of how much history the table holds.
Each batch reads those partitions and rewrites them as the next version. This keeps every block
compacted, and the other partitions are neither listed nor scanned.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr
from pyspark.sql.types import StructType

from wardlens.functions.literals import create_literal_df
from wardlens.sources.tables import PartTable, glob_paths
from wardlens.sources.workspace import persisted, setting

IDS_PER_BLOCK_SETTING = "spark.wardlens.idsPerBlock"
DEFAULT_IDS_PER_BLOCK = 100_000
# Block numbers wrap at this limit to bound the size of block lists. String ids are unordered, so they are hashed.
MAX_BLOCKS = 1 << 16
_TEXT_ID_BLOCK_COUNT = 64
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_PARTITION_PATTERN = re.compile(
    r"(?P<part>.*)/block_of_(?P<ids>[0-9]+)=(?P<block>[0-9]+)"
)


class BlockTable:
    """A versioned table partitioned on ``key``, a non-null id or date column. Version 0 is the initial write.

    The block size is fixed at creation by ``ids_per_block``, which defaults to ``spark.wardlens.idsPerBlock``.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        key: str,
        ids_per_block: int | None = None,
    ) -> None:
        self.key = key
        self._versions = PartTable(spark, table_dir)
        self._ids_per_block = ids_per_block or int(
            spark.conf.get(IDS_PER_BLOCK_SETTING, str(DEFAULT_IDS_PER_BLOCK))
        )
        self._written_in: dict[int, list[int]] = defaultdict(list)
        self._note_partitions(
            glob_paths(spark, self._versions.folder, "part-*/block_of_*")
        )

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if the table has not been created."""
        return self._versions.last

    @property
    def exists(self) -> bool:
        return self.version >= 0

    def create(self, rows: DataFrame) -> None:
        """Create the table from ``rows`` if it does not exist."""
        if not self.exists:
            self._schema = rows.schema
            self.replace(0, [0], rows)

    def blocks_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct block numbers for the keys in ``rows``."""
        return rows.agg(collect_set(self._block())).collect()[0][0]

    @contextmanager
    def touched_by(self, rows: DataFrame) -> Iterator[list[int]]:
        """Yield ``blocks_of(rows)``, keeping ``rows`` persisted for reuse until the context exits."""
        with persisted(rows):
            yield self.blocks_of(rows)

    def blocks_written_after(self, version: int) -> list[int]:
        return [
            block
            for block, versions in self._written_in.items()
            if versions[-1] > version
        ]

    def read(
        self, blocks: Iterable[int] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read ``blocks`` as of ``version``. Defaults to all blocks at the latest version."""
        spark, version = self._versions.spark, (
            self.version if version is None else version
        )
        paths = (
            self._path(block, version)
            for block in (list(self._written_in) if blocks is None else blocks)
        )
        # Cap listing parallelism: by default Spark launches one task per directory just to list its file.
        with setting(
            spark,
            _LISTING_PARALLELISM_SETTING,
            str(spark.sparkContext.defaultParallelism),
        ):
            return (
                spark.read.schema(self._schema)
                .parquet(*filter(None, paths))
                .filter(col(self.key).isNotNull())
            )

    def replace(self, version: int, blocks: Iterable[int], rows: DataFrame) -> None:
        """Overwrite ``blocks`` with ``rows``. No-op if the table is already at or past ``version``."""
        if version <= self.version:
            return
        # Add a null-key placeholder row so an emptied block still gets a partition that supersedes the old one.
        placeholders_df = create_literal_df(
            rows.sparkSession,
            [{self._column: block} for block in blocks],
            f"{self._column} int",
        )
        output_df = rows.withColumn(self._column, self._block()).unionByName(
            placeholders_df, allowMissingColumns=True
        )
        self._versions.write(
            version, output_df.hint("rebalance", self._column), [self._column]
        )
        self._note_partitions(
            glob_paths(rows.sparkSession, self._versions.parts[version], "block_of_*")
        )

    def append(self, version: int, blocks: list[int], rows: DataFrame) -> None:
        """Append ``rows``, all of which must belong to ``blocks``."""
        self.replace(version, blocks, self.read(blocks, version - 1).unionByName(rows))

    def _path(self, block: int, version: int) -> str | None:
        latest_version = next(
            (v for v in reversed(self._written_in.get(block, ())) if v <= version), None
        )
        return (
            None
            if latest_version is None
            else f"{self._versions.parts[latest_version]}/{self._column}={block}"
        )

    @property
    def _column(self) -> str:
        return f"block_of_{self._ids_per_block}"

    @cached_property
    def _schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(
                f"nothing has been stored in {self._versions.folder}"
            )
        return self._versions.spark.read.parquet(self._path(0, 0)).schema

    def _block(self) -> Column:
        key_type = self._schema[self.key].dataType.simpleString()
        key_expr = f"try_cast({self.key} AS {key_type})"
        if key_type == "string":
            return expr(
                f"if({key_expr} IS NULL, NULL, pmod(hash({key_expr}), {_TEXT_ID_BLOCK_COUNT}))"
            )
        numeric_key_expr = f"unix_date({key_expr})" if key_type == "date" else key_expr
        return expr(
            f"int(pmod({numeric_key_expr} DIV {self._ids_per_block}, {MAX_BLOCKS}))"
        )

    def _note_partitions(self, paths: list[str]) -> None:
        committed_versions = {
            path: version for version, path in self._versions.parts.items()
        }
        for partition in filter(None, map(_PARTITION_PATTERN.fullmatch, paths)):
            if partition["part"] in committed_versions:
                self._ids_per_block = int(partition["ids"])
                self._written_in[int(partition["block"])].append(
                    committed_versions[partition["part"]]
                )
