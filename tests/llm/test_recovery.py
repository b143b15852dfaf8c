"""Test that jobs with a shuffle return the same rows when some of their tasks are recomputed."""

from collections import Counter

import pytest

from tests.support.failures import collect_before_and_after_shuffle_loss
from wardlens.llm.chat import build_prefix_examples
from wardlens.sources.folder import read_table


def chat_examples(spark, data_dir):
    return build_prefix_examples(
        read_table(spark, data_dir, "conversations"), turns_per_part=2
    )


@pytest.mark.parametrize(
    "job",
    [
        chat_examples,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, test_data, as_if_large, job
):
    before, after = collect_before_and_after_shuffle_loss(
        spark, lambda: job(spark, str(test_data / "sf0.001"))
    )
    assert before and Counter(after) == Counter(before)
