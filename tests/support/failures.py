"""Fault injection helpers that simulate write failures and lost shuffle output."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from wardlens.sources.tables import PartTable


@contextmanager
def stop_at_write(table: str, part: int):
    """Inject a failure just before the given table part is written, and assert that it is triggered."""
    original_write = PartTable.write

    def failing_write(self, part_number, *args, **kwargs):
        if self.folder.endswith(table) and part_number == part:
            raise RuntimeError("stopped for the test")
        original_write(self, part_number, *args, **kwargs)

    with patch.object(PartTable, "write", failing_write), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def collect_before_and_after_shuffle_loss(spark, build_df) -> tuple[list, list]:
    """Collect ``build_df()``, drop every second map task's shuffle output, then collect the same plan again.

    Spark reruns only the lost tasks, so their recomputed output must be consistent with the surviving output.
    """
    first_shuffle_id = spark._jsc.sc().newShuffleId()
    df = build_df()
    rows_before = df.collect()

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().shuffleServerId()
    shuffles = [
        tracker.shuffleStatuses().get(n)
        for n in range(first_shuffle_id, spark._jsc.sc().newShuffleId())
    ]
    shuffles = [shuffle.get() for shuffle in shuffles if shuffle.isDefined()]
    for shuffle in shuffles:
        for map_index in range(0, len(shuffle.mapStatuses()), 2):
            shuffle.removeMapOutput(map_index, block_manager_id)
    tracker.incrementEpoch()

    def count_map_outputs() -> int:
        return sum(shuffle.numAvailableMapOutputs() for shuffle in shuffles)

    remaining_outputs = count_map_outputs()
    rows_after = df.collect()
    assert count_map_outputs() > remaining_outputs, "no task was rerun"
    return rows_before, rows_after
