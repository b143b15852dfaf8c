"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu än é".split()
# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "box",
    "node",
    "identity",
    "shard",
    "path",
    "lot",
    "features",
    "prediction",
    "block",
    "_block",
    "a.b",
)


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: random.Random, word_count: int) -> str:
    """Generate random sentences and paragraphs with ``word_count`` words in total."""
    parts, separator = [], ". "
    for word in words(rng, word_count):
        word = word.capitalize() if "." in separator else word
        separator = rng.choices([" ", ", ", ". ", ".\n"], [84, 6, 8, 2])[0]
        parts += [word, separator]
    return "".join(parts).strip()


def edge_case_texts() -> list[str | None]:
    long_text = generate_text(random.Random(99), 30_000)
    return [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "Two WORDS",
        "a b   😀 ÄÖ\x1cß \x00",
        "x" * 5000,
        long_text,
    ]


def create_documents_df(spark, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*", *[lit("own").alias(name) for name in (*CLASHING_COLUMNS, *extra_columns)]
    )


def assert_clashing_columns_survive(rows) -> None:
    assert rows and all(row[name] == "own" for row in rows for name in CLASHING_COLUMNS)


def min_reachable_ids(ids: list, has_edge) -> list:
    """Return the smallest non-null ID in each item's connected component. ``has_edge`` takes two indices."""
    components = [{n} for n in range(len(ids))]
    for a in range(len(ids)):
        for b in range(a):
            if components[a] is not components[b] and has_edge(a, b):
                merged = components[a] | components[b]
                for member in merged:
                    components[member] = merged
    return [
        min((ids[n] for n in component if ids[n] is not None), default=None)
        for component in components
    ]
