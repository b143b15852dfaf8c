"""Helpers for building small input tables. Rows are dicts, and omitted columns default to null."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardlens.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "array<string>": pa.list_(pa.string()),
    "array<struct<lowdrg:int,highdrg:int>>": pa.list_(
        pa.struct({"lowdrg": pa.int32(), "highdrg": pa.int32()})
    ),
}

BASE_TIME = datetime(2014, 1, 1)


def at(days: float = 0, **timedelta_kwargs: float) -> datetime:
    return BASE_TIME + timedelta(days=days, **timedelta_kwargs)


def make_unit_stay(unit_id, stay_id, person_id="a", **overrides) -> dict:
    return {
        "patientunitstayid": unit_id,
        "patienthealthsystemstayid": stay_id,
        "uniquepid": person_id,
        **overrides,
    }


def make_diagnosis(diagnosis_id, unit_id, code, **overrides) -> dict:
    return {
        "diagnosisid": diagnosis_id,
        "patientunitstayid": unit_id,
        "icd9code": code,
        "loadedtime": BASE_TIME,
        **overrides,
    }


def make_change(change_id, diagnosis_id, change_type, unit_id=None, code=None) -> dict:
    return make_diagnosis(
        diagnosis_id,
        unit_id,
        code,
        changeid=change_id,
        changetype=change_type,
        changedtime=BASE_TIME,
    )


def write_file(path: Path, table: str, rows: list[dict]) -> None:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in SCHEMAS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_file(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
