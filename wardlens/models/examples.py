"""Train/test splitting and aggregation of identical rows into weighted training examples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from wardlens.functions.literals import create_literal_df
from wardlens.sources.workspace import checkpoint

TEST_START_DATE = "2015-01-01"


def split(label_col: str, time_col: str, test_from: str) -> Column:
    """Return 'unlabelled' if the label is null, 'train' if the time is before the date ``test_from``, else 'test'."""
    is_before_cutoff = col(time_col) < lit(test_from).cast("timestamp_ntz")
    return (
        when(col(label_col).isNull(), "unlabelled")
        .when(is_before_cutoff, "train")
        .otherwise("test")
        .alias("split")
    )


def build_weighted_examples(
    df: DataFrame, input_cols: Sequence[str], label: Column, prior: float = 0.0
) -> DataFrame:
    """Group by ``input_cols`` and the binary ``label``, with the row count as ``weight``.

    A nonzero ``prior`` adds one pseudo-example per class, with that weight and null inputs. This keeps
    the fit well defined even if the input is empty or contains only one class.
    """
    examples = df.groupBy(*input_cols, label.cast("double").alias("label")).agg(
        expr("double(count(*)) AS weight")
    )
    if prior:
        prior_rows = [{"label": value, "weight": prior} for value in (0.0, 1.0)]
        prior_examples = create_literal_df(
            df.sparkSession, prior_rows, "label double, weight double"
        )
        examples = examples.unionByName(prior_examples, allowMissingColumns=True)
    return sort_and_checkpoint(examples)


def sort_and_checkpoint(examples: DataFrame) -> DataFrame:
    """Checkpoint examples for iterative training, sorted within partitions so that input order has no effect."""
    return checkpoint(examples.sortWithinPartitions(*examples.columns))
