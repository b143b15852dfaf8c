"""De-identify stay profiles for external researchers by removing ids, exact timestamps and rare demographics."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    expr,
    lit,
    sha2,
    struct,
    unhex,
    when,
    year,
)

from wardlens.columns import (
    ADMIT_TIME_COL,
    HOSPITAL_ID_COL,
    INDICATOR_MASK_COL,
    PERSON_ID_COL,
    STAY_ID_COL,
)
from wardlens.functions.attributes import AGE_CAP, age_band
from wardlens.operators.skew import dimension_join, salted_join
from wardlens.rules import INDICATORS
from wardlens.sources.csv_files import read_csv, write_csv
from wardlens.sources.schemas import select_required_columns
from wardlens.sources.tables import PartTable
from wardlens.sources.workspace import checkpoint

_TOKEN_COLUMNS = ("stay_token", "person_token")
_DEMOGRAPHIC_COLUMNS = ("hospitalregion", "gender", "age_band", "admit_year")

# The SHA-256 block size, and the HMAC inner and outer pad bytes (RFC 2104).
_HMAC_BLOCK_BYTES = 64
_HMAC_PADS = {"inner_key": 0x36, "outer_key": 0x5C}


def _hmac_keys(spark: SparkSession, secret: str) -> Column:
    """Return the padded HMAC keys as a scalar subquery, since a literal would leak into query plans and event logs."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _HMAC_BLOCK_BYTES else key).ljust(
        _HMAC_BLOCK_BYTES, b"\0"
    )
    keys = pa.table(
        {name: [bytes(byte ^ pad for byte in key)] for name, pad in _HMAC_PADS.items()}
    )
    return spark.createDataFrame(keys).select(struct(*_HMAC_PADS)).scalar()


def _pseudonymize(keys: Column, entity_type: str, id_col: str) -> Column:
    """Return the HMAC-SHA256 of ``entity_type:id``, so a stay and a person with the same id get different tokens."""
    message = concat(lit(f"{entity_type}:"), col(id_col).cast("string")).cast("binary")
    inner_digest = unhex(sha2(concat(keys["inner_key"], message), 256))
    return sha2(concat(keys["outer_key"], inner_digest), 256).alias(
        f"{entity_type}_token"
    )


def deidentify_stays(
    stays: DataFrame, hospital: DataFrame, secret: str, min_persons: int = 5
) -> DataFrame:
    """Return the stay table with pseudonymized ids, generalized demographics and the 30 indicators.

    If fewer than ``min_persons`` persons share a region, gender, age band and admission year, all four
    are set to null and ``masked`` is true. Tokens are linkable only if generated with the same secret.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret that is not empty")
    age, keys = col("age_years"), col("keys")
    # Remove ids and exact timestamps first so that they are never written to a checkpoint.
    generalized = stays.withColumn(
        "keys", _hmac_keys(stays.sparkSession, secret)
    ).select(
        _pseudonymize(keys, "stay", STAY_ID_COL),
        _pseudonymize(keys, "person", PERSON_ID_COL),
        HOSPITAL_ID_COL,
        "gender",
        age_band(when(age > AGE_CAP, AGE_CAP).otherwise(age)).alias("age_band"),
        year(ADMIT_TIME_COL).alias("admit_year"),
        INDICATOR_MASK_COL,
    )
    with_region = dimension_join(
        generalized,
        select_required_columns(
            hospital, "hospital", HOSPITAL_ID_COL, "hospitalregion"
        ),
        HOSPITAL_ID_COL,
        "left",
    )
    pseudonymized = checkpoint(
        with_region.select(
            *_TOKEN_COLUMNS,
            struct(*_DEMOGRAPHIC_COLUMNS).alias("demographics"),
            INDICATOR_MASK_COL,
        )
    )
    demographic_groups = pseudonymized.groupBy("demographics").agg(
        (count_distinct("person_token") < min_persons).alias("masked")
    )
    return salted_join(
        pseudonymized, demographic_groups, ["demographics"], row_id="stay_token"
    ).select(
        *_TOKEN_COLUMNS,
        *[
            expr(f"if(masked, NULL, demographics.{name}) AS {name}")
            for name in _DEMOGRAPHIC_COLUMNS
        ],
        "masked",
        *INDICATORS.dense(),
    )


def export_deidentified(
    stays: DataFrame, hospital: DataFrame, secret: str, folder: str
) -> DataFrame:
    """Write the output of ``deidentify_stays`` as CSV to a new part in ``folder`` and read it back.

    The current export is the highest-numbered committed part, so an interrupted run is safe to retry.
    """
    deidentified = deidentify_stays(stays, hospital, secret)
    exports = PartTable(stays.sparkSession, folder)
    part_path = exports.new_path(exports.last + 1)
    # Repartition and sort by token; otherwise file assignment and row order would reflect the real ids.
    write_csv(
        deidentified.repartition("stay_token").sortWithinPartitions("stay_token"),
        part_path,
    )
    return read_csv(
        stays.sparkSession,
        part_path,
        ", ".join(f"{name} {data_type}" for name, data_type in deidentified.dtypes),
    )
