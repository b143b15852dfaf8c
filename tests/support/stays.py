"""Reference stay records for a data directory, computed in DuckDB independently of Spark."""

from __future__ import annotations

from functools import cache
from types import SimpleNamespace

from tests.support.compare import run_sql
from wardlens.rules.sql import CLAIMS_CTES, COMMON_CTES, indicator_list

_STAYS_SQL = f"""{COMMON_CTES}, {CLAIMS_CTES}
FROM stay LEFT JOIN (SELECT stay_id, {indicator_list()} AS billed FROM claim_flags) USING (stay_id)
"""


@cache
def known_stays(data_dir: str) -> dict[int, SimpleNamespace]:
    """Map each stay ID to its attributes, charted ``indicators`` and ``billed`` indicators (None if it has no claim)."""
    dtypes, rows = run_sql(_STAYS_SQL, data_dir)
    return {
        row[0]: SimpleNamespace(
            **{name: value for (name, _), value in zip(dtypes, row)}
        )
        for row in rows
    }
