"""Mix sources to target weights by allocating a token budget over a hierarchy such as domain, language, source.

Each node splits its budget among its children by weight. A child's allocation is capped at the tokens
its subtree can supply, and the surplus is redistributed to its siblings. If all siblings are capped,
the surplus goes to their parent's siblings instead. Implemented entirely with the DataFrame API.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    try_element_at,
    when,
    xxhash64,
)

from wardlens.functions.literals import typed_literal
from wardlens.llm.frames import (
    WORD_PATTERN,
    pack_input_columns,
    unpack_input_columns,
    sanitize_text,
)
from wardlens.operators.ordered import OrderedGroups, before
from wardlens.operators.skew import dimension_join
from wardlens.sources.workspace import checkpoint


@dataclass(frozen=True)
class MixConfig:
    """Source weights and token budget for a data mixture.

    ``weights`` lists the hierarchy's levels from the top, mapping each column to the relative weights of
    its values. A path such as ``"web/en"`` overrides a value's weight under one parent. Null and unlisted
    values use ``default_weight``, and a weight of 0 excludes a subtree. The budget is
    ``total_tokens`` if set, otherwise ``corpus_share`` of all tokens. No leaf is read more than
    ``max_epochs`` times, even if that leaves the budget unmet.
    """

    weights: Mapping[str, Mapping[str, float]]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    default_weight: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        values = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        values += [
            self.total_tokens or 0,
            self.corpus_share,
            self.max_epochs,
            self.default_weight,
        ]
        if not self.weights or not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "a recipe needs one level or more, and numbers that are finite and not negative"
            )

    def path(self) -> Column:
        return array(*[col(level).cast("string") for level in self.weights]).alias(
            "path"
        )

    def weight(self, depth: int) -> Column:
        """Return the weight of the node at the given 1-based depth of ``path``."""
        weight_map = typed_literal(
            dict(list(self.weights.values())[depth - 1]), "map<string, double>"
        )
        keys = array_join(F.slice("path", 1, depth), "/", ""), col("path")[depth - 1]
        return coalesce(
            *[try_element_at(weight_map, key) for key in keys],
            lit(float(self.default_weight)),
        )


def estimate_token_count() -> Column:
    """Estimate tokens without a tokenizer, as the word count of ``text`` plus one end-of-document token."""
    return regexp_count(sanitize_text(), lit(WORD_PATTERN)) + 1


def compute_leaf_budgets(leaves: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the token ``budget`` of each leaf with a positive weight, given each leaf's ``path`` and ``tokens``."""
    depths = range(1, len(config.weights) + 1)
    eligible_leaves = leaves.filter(array_min(array(*map(config.weight, depths))) > 0)
    total_budget = (
        F.sum("tokens") * config.corpus_share
        if config.total_tokens is None
        else lit(config.total_tokens)
    )
    nodes = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        total_budget.cast("double").alias("budget")
    )

    # Water-filling: siblings are exhausted in ascending order of supply per unit weight. Treating each prefix
    # as exhausted gives a candidate budget per unit weight for the rest, and the maximum is the correct one.
    siblings = Window.partitionBy("parent")
    supply_ratio_window = siblings.orderBy(col("supply") / col("weight"), "path")
    preceding_supply = F.sum("supply").over(supply_ratio_window) - col("supply")
    remaining_weight = F.sum("weight").over(
        siblings.orderBy(desc(col("supply") / col("weight")), desc("path"))
    )
    for depth in depths:
        nodes = (
            eligible_leaves.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg(
                F.sum("tokens").alias("tokens"),
                F.sum(floor(col("tokens") * config.max_epochs)).alias("supply"),
            )
            .withColumns(
                {
                    "parent": F.slice("path", 1, depth - 1),
                    "weight": config.weight(depth),
                }
            )
            .join(nodes.selectExpr("path AS parent", "budget"), "parent")
            .withColumn(
                "per_weight", (col("budget") - preceding_supply) / remaining_weight
            )
            .withColumn(
                "budget",
                least("supply", col("weight") * F.max("per_weight").over(siblings)),
            )
        )
    return nodes.select(
        "path", "tokens", F.round("budget").cast("long").alias("budget")
    )


def mix_sources(
    docs: DataFrame, config: MixConfig, tokens: Column | None = None
) -> DataFrame:
    """Return each document once per ``epoch`` in which it is selected, with ``n_tokens`` and ``shuffle_key``.

    Each leaf is read one epoch at a time, ordered by the seeded ``shuffle_key``, until its budget is
    met. Documents are never truncated, so the last one may exceed the budget. ``tokens`` is the token
    count per document and defaults to ``estimate_token_count``. Counts that are null or below 1 become 1,
    as for null and empty texts. Null is a valid value at every level. Rows with the same id and text,
    including nulls, are selected together. Other columns pass through unless an output column has the
    same name, and empty input produces empty output.

    Texts are not shuffled: each leaf's last epoch is ranked in blocks, using only keys and counts, to
    find its cutoff key. The result is independent of the input partitioning.
    """
    token_count = greatest(
        (estimate_token_count() if tokens is None else tokens).cast("long"), lit(1)
    )
    keyed_docs = docs.select(
        pack_input_columns(),
        config.path(),
        xxhash64("doc_id", "text").alias("identity"),
        token_count.alias("n_tokens"),
    )

    def shuffle_key(epoch_col: str) -> Column:
        return xxhash64(lit(config.seed), epoch_col, "identity")

    token_counts = checkpoint(keyed_docs.select("path", "identity", "n_tokens"))
    leaves = checkpoint(
        token_counts.groupBy("path").agg(F.sum("n_tokens").alias("tokens"))
    )
    plan = compute_leaf_budgets(leaves, config).selectExpr(
        "path", "int(budget DIV tokens) AS whole", "budget % tokens AS rest"
    )
    plan = checkpoint(plan)
    partial_epochs = dimension_join(
        token_counts, plan.filter("rest > 0"), "path"
    ).withColumn("key", shuffle_key("whole"))
    cutoff_keys = (
        OrderedGroups.of(
            partial_epochs.select("path", "key", "n_tokens", "rest"), ["path"], ["key"]
        )
        .scan(taken=before(F.sum, col("n_tokens")))
        .filter("taken < rest")
        .groupBy("path")
        .agg(F.max("key").alias("last_key"))
    )
    n_epochs = col("whole") + when(
        shuffle_key("whole") <= col("last_key"), 1
    ).otherwise(0)
    docs_with_plan = dimension_join(
        keyed_docs, plan.join(cutoff_keys, "path", "left"), "path"
    )
    selected = docs_with_plan.withColumn(
        "epoch", explode(when(n_epochs > 0, sequence(lit(0), n_epochs - 1)))
    )
    return unpack_input_columns(
        selected,
        epoch=col("epoch"),
        n_tokens=col("n_tokens"),
        shuffle_key=shuffle_key("epoch"),
    )
