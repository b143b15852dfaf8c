"""Test stored tables and named snapshots across failures and restarts."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from tests.support.compare import assert_same_rows
from tests.support.tables import session_settings
from wardlens.plans.jobs import comorbidity_profile
from wardlens.sources.blocks import BlockTable
from wardlens.sources.tables import PartTable, overwrite_table, read_stored_table
from wardlens.sources.workspace import (
    CHECKPOINT_SETTING,
    RESULTS_SETTING,
    new_scratch_dir,
    new_result_dir,
    get_checkpoint_dir,
)


def create_failing_df(spark):
    return spark.range(8).filter(assert_true(col("id") < 7, "the build broke").isNull())


def write_incomplete_part(df, table_dir: Path, part_number: int) -> None:
    part_dir = table_dir / f"part-{part_number:08d}-{'0' * 32}"
    df.write.parquet(str(part_dir))
    (part_dir / "_SUCCESS").unlink()


def test_part_writes_are_idempotent_and_incomplete_parts_are_ignored(spark, tmp_path):
    PartTable(spark, tmp_path).write(0, spark.range(2))
    write_incomplete_part(spark.range(50, 60), tmp_path, 1)
    table = PartTable(spark, tmp_path)
    table.write(0, spark.range(100))
    table.write(1, spark.range(2, 3))
    assert_same_rows(PartTable(spark, tmp_path).read(), [(0,), (1,), (2,)])


def test_overwrite_replaces_table_and_preserves_unrelated_files(spark, tmp_path):
    table_dir = tmp_path / "with blank"
    table_dir.mkdir()
    (table_dir / "notes.txt").write_text("keep")
    with pytest.raises(FileNotFoundError):
        read_stored_table(spark, table_dir)
    overwrite_table(spark.range(5), table_dir)
    overwrite_table(spark.range(1).selectExpr("'other' AS shape"), table_dir)
    assert_same_rows(read_stored_table(spark, table_dir), [("other",)])
    assert (table_dir / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("key_type", ["bigint", "string", "decimal(30,0)"])
def test_block_replacement_is_versioned_and_preserves_block_size(
    spark, tmp_path, key_type
):
    def make_df(*keys):
        return spark.createDataFrame([(key,) for key in keys], "key long").selectExpr(
            f"cast(key AS {key_type})"
        )

    BlockTable(spark, tmp_path, "key", ids_per_block=10).create(make_df(-15, 1, 2**62))
    keys_by_version = [{-15, 1, 2**62}]
    for version, (added, removed) in enumerate(
        [((2, 25), ()), ((), ()), ((), (25, -15)), ((26,), (1,))], start=1
    ):
        table = BlockTable(spark, tmp_path, "key", ids_per_block=3)
        blocks = table.blocks_of(make_df(*added, *removed))
        table.replace(
            version,
            blocks,
            table.read(blocks).subtract(make_df(*removed)).union(make_df(*added)),
        )
        table.append(version, blocks, make_df(99))
        keys_by_version.append(keys_by_version[-1] - set(removed) | set(added))

    table.append(5, table.blocks_of(make_df(3)), make_df(3))
    next(tmp_path.glob("part-00000005-*/_SUCCESS")).unlink()
    for version, expected_keys in enumerate([*keys_by_version, keys_by_version[-1]]):
        assert_same_rows(
            BlockTable(spark, tmp_path, "key").read(version=version),
            make_df(*expected_keys).collect(),
        )


def test_rejects_path_containing_glob_pattern(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        overwrite_table(spark.range(1), tmp_path / "run[1]")


def test_results_are_stored_outside_scratch_dir(spark, awkward_dir, tmp_path):
    scratch_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert not any(
        scratch_dir in file
        for file in comorbidity_profile(spark, awkward_dir).inputFiles()
    )
    with session_settings(spark, {RESULTS_SETTING: str(tmp_path)}):
        assert Path(new_result_dir(spark, "work")).parent == tmp_path
    local_warehouse_conf = {
        "spark.sql.warehouse.dir": "file:/home/analyst/spark-warehouse"
    }
    with pytest.raises(RuntimeError, match=RESULTS_SETTING):
        new_result_dir(
            SimpleNamespace(
                conf=local_warehouse_conf, sparkContext=SimpleNamespace(master="yarn")
            ),
            "work",
        )


def test_scratch_dirs_use_configured_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {CHECKPOINT_SETTING: str(tmp_path)}):
            assert Path(new_scratch_dir(spark, "work")).parent == tmp_path


@pytest.mark.parametrize(
    "master", ["yarn", "spark://example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
