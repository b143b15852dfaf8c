"""Ingestion jobs that read from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.sources.export_lines import import_lines
from wardlens.sources.folder import read_table
from wardlens.sources.workspace import new_result_dir


def diagnosis_export_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse hospital CSV exports into typed rows, and quarantine invalid lines with a rejection reason."""
    lines_df = read_table(spark, data_dir, "diagnosis_export")
    return import_lines(
        lines_df, output_dir or new_result_dir(spark, "diagnosis-import")
    )
