"""Tests that warehouse transactions are atomic and that maintenance preserves table contents."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from areapulse.feeds import BIKE
from areapulse.plans.dedup import deduplicate
from areapulse.plans.maintenance import compact
from areapulse.sources.inputs import register_bronze_history, read_bronze
from areapulse.sources.scratch import scratch_root
from areapulse.sources.warehouse import ConcurrentWriteError
from tests.support import (
    append,
    at,
    to_multiset,
    make_bronze_df,
    append_table_file,
    collect_row_counts,
    make_string_table,
)


def local(uri):
    return Path(urlparse(uri).path)


def test_failed_transaction_rolls_back_and_leaves_no_orphan_files(spark, warehouse):
    warehouse.store("one", spark.range(1))
    files_before = sorted(local(warehouse.root).rglob("*.parquet"))
    with pytest.raises(PySparkException), warehouse.change() as txn:
        txn.replace("one", spark.range(5))
        txn.replace(
            "two", spark.range(5).filter(F.assert_true(F.col("id") < 4).isNull())
        )
    assert list(warehouse.snapshot().tables) == ["one"]
    assert collect_row_counts(warehouse.read("one")) == to_multiset((0,))
    assert sorted(local(warehouse.root).rglob("*.parquet")) == files_before


def test_readers_have_snapshot_isolation(spark, warehouse):
    old_df = warehouse.store("table", spark.range(1))
    new_df = warehouse.store("table", spark.range(1, 2))
    assert (collect_row_counts(old_df), collect_row_counts(new_df)) == (
        to_multiset((0,)),
        to_multiset((1,)),
    )


def test_concurrent_write_conflict_rejects_later_commit(spark, warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.change() as stale_txn:
        stale_txn.replace("table", spark.range(5))
        warehouse.store("table", spark.range(1))
    assert collect_row_counts(warehouse.read("table")) == to_multiset((0,))


def test_registered_history_is_read_in_place_and_never_modified(
    spark, warehouse, tmp_path
):
    history_dir = tmp_path / "history"
    append_table_file(
        history_dir,
        BIKE.table,
        make_string_table(BIKE.columns, [{"create_at": at(10)}]),
    )
    append_table_file(
        history_dir,
        BIKE.table,
        make_string_table(
            [*BIKE.columns, "late"], [{"create_at": at(10, 5), "late": "1"}]
        ),
    )
    contents_before = {path: path.read_bytes() for path in history_dir.rglob("part-*")}

    register_bronze_history(warehouse, str(history_dir), [BIKE])
    assert collect_row_counts(warehouse.read(BIKE.table), "late") == to_multiset(
        (None,), ("1",)
    )
    deduplicate(warehouse)
    register_bronze_history(warehouse, str(history_dir), [BIKE])

    assert collect_row_counts(
        read_bronze(spark, warehouse.root, BIKE), "create_at"
    ) == to_multiset((at(10),))
    assert {
        path: path.read_bytes() for path in history_dir.rglob("part-*")
    } == contents_before


def test_history_without_timestamp_column_is_rejected(warehouse, inbox):
    append_table_file(
        inbox,
        BIKE.table,
        make_string_table(["sbike_spot_id", "area_cd", "created"], []),
    )
    with pytest.raises(ValueError, match="create_at"):
        register_bronze_history(warehouse, inbox, [BIKE])


def test_compaction_merges_files_by_day_preserves_rows_and_is_incremental(
    spark, warehouse
):
    batches = [
        ([at(1), at(1), "soon"], []),
        ([at(2), at(2, day=2)], ["late"]),
        ([at(3, day=2), "never"], []),
    ]
    for timestamps, extra_columns in batches:
        rows = [
            {"create_at": timestamp, **dict.fromkeys(extra_columns, "x")}
            for timestamp in timestamps
        ]
        append(warehouse, BIKE, make_bronze_df(spark, BIKE, rows, extra_columns))
    rows_before = collect_row_counts(warehouse.read(BIKE.table))

    compact(warehouse)
    compacted_snapshot = warehouse.snapshot()
    compacted_files = set(warehouse.read(BIKE.table).inputFiles())
    compact(warehouse)
    assert (collect_row_counts(warehouse.read(BIKE.table)), len(compacted_files)) == (
        rows_before,
        3,
    )
    assert warehouse.snapshot().version == compacted_snapshot.version

    append(warehouse, BIKE, make_bronze_df(spark, BIKE, [{"create_at": at(4, day=2)}]))
    compact(warehouse)
    recompacted_files = set(warehouse.read(BIKE.table).inputFiles())
    assert (len(recompacted_files), len(recompacted_files & compacted_files)) == (3, 2)
    deduplicate(warehouse)
    assert warehouse.read(BIKE.table).count() == 6


def test_compaction_splits_large_day_without_increasing_file_count(spark, warehouse):
    append(
        warehouse,
        BIKE,
        make_bronze_df(
            spark, BIKE, [{"create_at": at(1, minute)} for minute in range(60)]
        ).repartition(8),
    )
    compact(warehouse, text_bytes_per_file=10)
    assert (
        1 < len(warehouse.read(BIKE.table).inputFiles()) <= 8
        and warehouse.read(BIKE.table).count() == 60
    )


def test_retention_removes_superseded_hourly_partitions_and_preserves_rows(
    spark, warehouse
):
    for timestamps in ([at(1), at(4, 30)], [at(4), "soon"]):
        append(
            warehouse,
            BIKE,
            make_bronze_df(
                spark, BIKE, [{"create_at": timestamp} for timestamp in timestamps]
            ),
        )
        deduplicate(warehouse)
    for path in map(local, warehouse.unused_paths()):
        shutil.rmtree(path) if path.is_dir() else path.unlink()

    all_files_df = spark.read.parquet(
        f"{warehouse.root}/{BIKE.table}", recursiveFileLookup=True
    )
    assert collect_row_counts(warehouse.read(BIKE.table)) == collect_row_counts(
        all_files_df
    )
    assert collect_row_counts(all_files_df, "create_at") == to_multiset(
        (at(1),), (at(4),), ("soon",)
    )


def test_cleanup_removes_only_superseded_directories_written_by_current_run(
    spark, warehouse
):
    append(warehouse, BIKE, make_bronze_df(spark, BIKE, [{"create_at": at(1)}]))
    writes_before = warehouse.snapshot().table(BIKE.table).writes
    with warehouse.without_leftovers():
        append(warehouse, BIKE, make_bronze_df(spark, BIKE, [{"create_at": at(2)}]))
        deduplicate(warehouse)
    remaining_dirs = {
        path.name for path in (local(warehouse.root) / BIKE.table).iterdir()
    }
    assert (
        remaining_dirs == writes_before | warehouse.snapshot().table(BIKE.table).writes
    )


def test_scratch_root_is_under_shared_checkpoint_dir(spark):
    assert local(scratch_root(spark)).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_compaction_writes_each_file_of_a_large_day_in_a_separate_task(
    spark, warehouse
):
    docks = [
        {"sbike_spot_id": f"{dock_id:081}", "create_at": at(1, day=1 + dock_id % 3)}
        for dock_id in range(1500)
    ]
    append(warehouse, BIKE, make_bronze_df(spark, BIKE, docks).repartition(8))
    compact(warehouse, text_bytes_per_file=9000)

    compacted_df = warehouse.read(BIKE.table)
    task_ids = [local(uri).name.split("-")[1] for uri in compacted_df.inputFiles()]
    assert len(task_ids) == len(set(task_ids)) == 18
    assert collect_row_counts(compacted_df) == collect_row_counts(
        make_bronze_df(spark, BIKE, docks)
    )
