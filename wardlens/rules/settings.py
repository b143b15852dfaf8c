"""Local settings for the built-in indicators."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlens.columns import INDICATOR_COL
from wardlens.rules import INDICATORS
from wardlens.sources.schemas import InputError, select_required_columns


def collect_indicator_settings(
    indicator_setting: DataFrame, setting_col: str
) -> dict[str, Any]:
    """Collect the non-null values of a setting into a dict keyed by indicator name.

    Raises ``InputError`` if any of the 30 built-in indicators has more than one value.
    """
    rows = (
        select_required_columns(
            indicator_setting, "indicator_setting", INDICATOR_COL, setting_col
        )
        .filter(
            col(INDICATOR_COL).isin(*INDICATORS.names) & col(setting_col).isNotNull()
        )
        .take(len(INDICATORS.names) + 1)
    )
    values_by_indicator = dict(map(tuple, rows))
    if len(values_by_indicator) < len(rows):
        raise InputError(
            f"indicator_setting: an indicator has more than one {setting_col}"
        )
    return values_by_indicator
