"""Apply a change data capture (CDC) feed of corrections to the diagnoses and a stored profile.

For each diagnosis, the change with the highest ``changeid`` wins regardless of arrival order.
Change type 'D' is a delete; any other type is an upsert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline_outer, lit, max_by, struct, when

from wardlens.columns import (
    CODE_COL,
    DIAGNOSIS_ID_COL,
    FLAG_MASK_COL,
    PRIORITY_COL,
    RAW_CODE_COL,
    STAY_ID_COL,
    UNIT_STAY_ID_COL,
)
from wardlens.functions.codes import truncate_code
from wardlens.operators.classify import select_indicators, with_flag_mask
from wardlens.operators.rollup import roll_up_indicator_masks, roll_up, merge_flag_masks
from wardlens.operators.sieve import split_by_bloom_filter
from wardlens.sources.blocks import BlockTable
from wardlens.sources.schemas import select_required_columns

_VALUE_COLUMNS = (UNIT_STAY_ID_COL, RAW_CODE_COL, PRIORITY_COL)


def _charted(diagnosis: DataFrame) -> DataFrame:
    return select_required_columns(
        diagnosis, "diagnosis", DIAGNOSIS_ID_COL, *_VALUE_COLUMNS
    )


def _normalize_changes(changes: DataFrame) -> DataFrame:
    metadata_exprs = [
        "cast(changeid AS bigint) AS last_changeid",
        "changetype <=> 'D' AS deleted",
    ]
    validated = select_required_columns(
        changes,
        "diagnosis_change",
        "changeid",
        "changetype",
        DIAGNOSIS_ID_COL,
        *_VALUE_COLUMNS,
    )
    return validated.selectExpr(DIAGNOSIS_ID_COL, *_VALUE_COLUMNS, *metadata_exprs)


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    latest_change = max_by(
        struct(*_VALUE_COLUMNS, "last_changeid", "deleted"), "last_changeid"
    )
    return (
        changes.groupBy(DIAGNOSIS_ID_COL)
        .agg(latest_change.alias("outcome"))
        .select(DIAGNOSIS_ID_COL, "outcome.*")
    )


def _overlaid(charted: DataFrame, latest: DataFrame) -> DataFrame:
    upserts = latest.filter(~col("deleted")).drop("deleted")
    return charted.join(latest, DIAGNOSIS_ID_COL, "left_anti").unionByName(
        upserts, allowMissingColumns=True
    )


def _with_truncated_code(diagnoses: DataFrame) -> DataFrame:
    return diagnoses.withColumn(CODE_COL, truncate_code(col(RAW_CODE_COL)))


def compute_before_after_masks(
    patient: DataFrame, diagnosis: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each stay's indicator mask before (``was``) and after (``now``) the changes, without storing anything."""
    latest = _get_latest_changes(_normalize_changes(changes))
    charted = _charted(diagnosis).join(
        latest.selectExpr(DIAGNOSIS_ID_COL, "true AS changed"), DIAGNOSIS_ID_COL, "left"
    )
    upserts = latest.filter(~col("deleted")).selectExpr(
        UNIT_STAY_ID_COL, RAW_CODE_COL, "false", "true"
    )
    combined = charted.selectExpr(
        UNIT_STAY_ID_COL, RAW_CODE_COL, "true AS was", "changed IS NULL AS now"
    ).union(upserts)
    return roll_up_indicator_masks(
        _with_truncated_code(combined), patient, "was", "now"
    )


class DiagnosisStore:
    """A merge-on-read diagnosis table that accepts corrections.

    The base rows are written once, and the latest change for each diagnosis is applied on read.
    Deletes are kept as tombstones so that a late-arriving older change cannot undo them. Merges are
    idempotent and independent of batching and order. Duplicate rows are stored as received and
    deduplicated on read, so jobs that only consume changes avoid a full shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._charted = BlockTable(spark, f"{folder}/charted", DIAGNOSIS_ID_COL)
        self._changes = BlockTable(spark, f"{folder}/changes", DIAGNOSIS_ID_COL)

    @property
    def version(self) -> int:
        """The number of merges so far."""
        return self._changes.version

    def create(self, diagnosis: DataFrame) -> None:
        """Write the initial diagnoses if they are not already stored."""
        charted = _charted(diagnosis)
        self._charted.create(charted)
        self._changes.create(
            charted.filter("false").selectExpr(
                "*", "0L AS last_changeid", "false AS deleted"
            )
        )

    def merge(self, changes: DataFrame) -> None:
        """Merge ``changes`` into the stored latest changes, rewriting only the affected id blocks."""
        incoming = _normalize_changes(changes)
        blocks = self._changes.blocks_of(incoming)
        existing = self._changes.read(blocks)
        self._changes.replace(
            self.version + 1,
            blocks,
            _get_latest_changes(existing.unionByName(incoming)),
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the diagnoses as of ``version`` (the latest by default), each with the id of its last change."""
        return _overlaid(
            self.as_delivered().distinct(), self._changes.read(version=version)
        )

    def as_delivered(self) -> DataFrame:
        """Read the base rows, including duplicates."""
        return self._charted.read()

    def moves_since(self, version: int) -> DataFrame:
        """Return deltas for diagnoses changed after ``version``: ``diagnoses`` is 1 for new values and -1 for old.

        Base values appear once per occurrence in ``as_delivered``.
        """
        blocks = self._changes.blocks_written_after(version)
        previous_changes = self._changes.read(blocks, version)
        new_changes = self._changes.read(blocks).join(
            previous_changes, [DIAGNOSIS_ID_COL, "last_changeid"], "left_anti"
        )
        candidates, _ = split_by_bloom_filter(
            self._charted.read(blocks), new_changes, DIAGNOSIS_ID_COL
        )
        old_rows = _overlaid(candidates, previous_changes).join(
            new_changes, DIAGNOSIS_ID_COL, "left_semi"
        )
        new_rows = new_changes.filter(~col("deleted"))
        return new_rows.selectExpr(
            UNIT_STAY_ID_COL, RAW_CODE_COL, "1L AS diagnoses"
        ).union(old_rows.selectExpr(UNIT_STAY_ID_COL, RAW_CODE_COL, "-1L"))


def _count_by_unit_and_mask(diagnoses: DataFrame) -> DataFrame:
    flagged = with_flag_mask(_with_truncated_code(diagnoses)).filter(
        col(FLAG_MASK_COL) != 0
    )
    return flagged.groupBy(UNIT_STAY_ID_COL, FLAG_MASK_COL).agg(
        F.sum("diagnoses").alias("diagnoses")
    )


def _profile_rows(counts: DataFrame) -> DataFrame:
    """Build each stay's indicators and their ``support`` from ``diagnoses`` counts by stay and flag mask."""
    totals = (
        counts.repartition(STAY_ID_COL)
        .groupBy(STAY_ID_COL, FLAG_MASK_COL)
        .agg(F.sum("diagnoses").alias("diagnoses"))
    )
    supported = totals.withColumn(
        FLAG_MASK_COL, when(col("diagnoses") > 0, col(FLAG_MASK_COL))
    )
    support = expr(
        f"collect_list(({FLAG_MASK_COL}, diagnoses)) FILTER (WHERE diagnoses > 0) AS support"
    )
    return select_indicators(
        supported.groupBy(STAY_ID_COL).agg(support, merge_flag_masks()),
        STAY_ID_COL,
        "support",
    )


class IncrementalProfile:
    """A materialized per-stay profile that applies corrections by recomputing only the affected stays.

    Each stay stores the number of rows supporting each of its flags. A change subtracts its diagnosis's
    rows from the old count and adds one to the new, so the stay's other diagnoses are never read.
    This requires a stable mapping from unit stays to stays, so ``patient`` is snapshotted at creation.

    The profile's version records the last merge it reflects. If a run is interrupted between the merge
    and the refresh, the next refresh applies all outstanding merges.
    """

    def __init__(self, patient: DataFrame, folder: str) -> None:
        spark = patient.sparkSession
        self._patient = select_required_columns(
            patient, "patient", UNIT_STAY_ID_COL, STAY_ID_COL
        ).filter(col(STAY_ID_COL).isNotNull())
        self.diagnoses = DiagnosisStore(spark, f"{folder}/diagnoses")
        self._unit_stays = BlockTable(
            spark, f"{folder}/lookups/unit_stays", UNIT_STAY_ID_COL
        )
        self._profile = BlockTable(spark, f"{folder}/profile", STAY_ID_COL)

    def create(self, diagnosis: DataFrame) -> None:
        """Write the initial diagnoses and their profile if they are not already stored."""
        if self._profile.exists:
            return
        self.diagnoses.create(diagnosis)
        self._unit_stays.create(self._patient)
        unit_counts = _count_by_unit_and_mask(
            self.diagnoses.as_delivered().withColumn("diagnoses", lit(1))
        )
        grouped_counts = (
            self._unit_stays.read()
            .join(unit_counts, UNIT_STAY_ID_COL, "left")
            .groupBy(STAY_ID_COL, FLAG_MASK_COL)
        )
        self._profile.create(
            _profile_rows(grouped_counts.agg(F.sum("diagnoses").alias("diagnoses")))
        )

    def apply(self, changes: DataFrame) -> None:
        self.diagnoses.merge(changes)
        self.refresh()

    def refresh(self) -> None:
        """Upsert the stays affected by merges since the last refresh."""
        if self._profile.version == self.diagnoses.version:
            return
        unit_deltas = _count_by_unit_and_mask(
            self.diagnoses.moves_since(self._profile.version)
        )
        with self._unit_stays.touched_by(unit_deltas) as unit_blocks:
            stay_deltas = roll_up(
                unit_deltas,
                self._unit_stays.read(unit_blocks),
                by=[FLAG_MASK_COL],
                diagnoses=F.sum,
            )
            with self._profile.touched_by(stay_deltas) as profile_blocks:
                candidates, unaffected = split_by_bloom_filter(
                    self._profile.read(profile_blocks), stay_deltas, STAY_ID_COL
                )
                recomputed = _profile_rows(
                    candidates.select(STAY_ID_COL, inline_outer("support")).unionByName(
                        stay_deltas
                    )
                )
                self._profile.replace(
                    self.diagnoses.version,
                    profile_blocks,
                    unaffected.unionByName(recomputed),
                )

    def read(self) -> DataFrame:
        return self._profile.read().drop("support")
