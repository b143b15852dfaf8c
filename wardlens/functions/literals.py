"""Helpers for passing complex-typed constants to Spark as a single literal."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, inline


def literal_sql(value: object, data_type: str) -> str:
    """Build SQL for an array or map of the given DDL type. Catalyst constant-folds it into a single literal."""
    # JSON-escape single quotes, which would end the SQL string, and dollar signs, which could trigger variable substitution.
    escaped_json = re.sub(
        "['$]", lambda match: rf"\u{ord(match[0]):04x}", json.dumps(value)
    )
    return f"from_json(r'{escaped_json}', '{data_type}')"


def typed_literal(value: object, data_type: str) -> Column:
    return expr(literal_sql(value, data_type))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small constant DataFrame, such as a rule list, that can be read without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(typed_literal(list(rows), f"array<struct<{schema}>>"))
    )
