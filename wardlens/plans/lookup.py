"""Point lookups of stays in a stored snapshot, without reading its source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    exists,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from wardlens.columns import INDICATOR_MASK_COL, STAY_ID_COL
from wardlens.operators.skew import salted_join
from wardlens.rules import INDICATORS
from wardlens.sources.schemas import InputError
from wardlens.sources.tables import PartTable

MAX_PUSHDOWN_STAYS = 1000


def _get_file_stay_ranges(snapshots: PartTable) -> DataFrame:
    """Return the min and max stay id per file of the latest snapshot, persisting them alongside it on first use."""
    ranges = PartTable(snapshots.spark, f"{snapshots.folder}/stay_ranges")
    if snapshots.last not in ranges.parts:
        by_file = snapshots.read([snapshots.last]).groupBy(
            col("_metadata.file_name").alias("file")
        )
        ranges.write(
            snapshots.last,
            by_file.agg(
                F.min(STAY_ID_COL).alias("lowest"), F.max(STAY_ID_COL).alias("highest")
            ),
        )
    return ranges.read([snapshots.last])


def _read_pruned_snapshot(snapshots: PartTable, requests: DataFrame) -> DataFrame:
    """Read the latest snapshot with file pruning and predicate pushdown, or in full above ``MAX_PUSHDOWN_STAYS`` stays."""
    requested_ids = [
        stay_id
        for (stay_id,) in requests.select(STAY_ID_COL)
        .dropna()
        .distinct()
        .take(MAX_PUSHDOWN_STAYS + 1)
    ]
    if len(requested_ids) > MAX_PUSHDOWN_STAYS:
        return snapshots.read([snapshots.last])
    any_id_in_range = exists(
        lit(requested_ids),
        lambda stay_id: stay_id.between(col("lowest"), col("highest")),
    )
    files = [
        f"{snapshots.parts[snapshots.last]}/{row.file}"
        for row in _get_file_stay_ranges(snapshots).filter(any_id_in_range).collect()
    ]
    if not files:
        return snapshots.read([snapshots.last]).filter(lit(False))
    return snapshots.spark.read.parquet(*files).filter(
        col(STAY_ID_COL).isin(requested_ids)
    )


def look_up_stays(
    requests: DataFrame, snapshot_dir: str, request_id_col: str
) -> DataFrame:
    """Look up each request's stay id in the latest snapshot that ``build_snapshot`` wrote to ``snapshot_dir``.

    ``snapshot_rows`` counts the stay's rows in the snapshot, and ``indicators`` lists those that are set.
    A null or unknown stay id has 0 rows and null indicators. Raises ``InputError`` if no snapshot exists.
    """
    snapshots = PartTable(requests.sparkSession, snapshot_dir)
    if not snapshots.parts:
        raise InputError(f"there is no snapshot in {snapshot_dir}")
    stay_summaries = (
        _read_pruned_snapshot(snapshots, requests)
        .groupBy(STAY_ID_COL)
        .agg(
            count("*").alias("snapshot_rows"),
            bit_or(INDICATORS.packed()).alias(INDICATOR_MASK_COL),
        )
    )
    return salted_join(
        requests.select(request_id_col, STAY_ID_COL),
        stay_summaries,
        [STAY_ID_COL],
        "left",
        row_id=request_id_col,
    ).select(
        request_id_col,
        STAY_ID_COL,
        zeroifnull("snapshot_rows").alias("snapshot_rows"),
        when(isnotnull(INDICATOR_MASK_COL), INDICATORS.members()).alias("indicators"),
    )
