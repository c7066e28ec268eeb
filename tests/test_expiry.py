"""Test that expiry removes old bronze rows in every storage layout and leaves other data unchanged."""

from datetime import date

import pytest

from areapulse.feeds import BIKE
from areapulse.plans.dedup import deduplicate
from areapulse.plans.maintenance import compact, expire
from tests.support import append, at, to_multiset, make_bronze_df, collect_row_counts

EXPIRED_TIMESTAMPS = [at(0, day=1), at(23, 59, day=1)]
RETAINED_TIMESTAMPS = [at(0, day=2), at(5, day=3), "2024-13-01-00:00:00", None]


def make_bike_df(spark, timestamps):
    return make_bronze_df(
        spark,
        BIKE,
        [
            {BIKE.key[0]: f"dock {timestamp}", "create_at": timestamp}
            for timestamp in timestamps
        ],
    )


def read_timestamps(source):
    return collect_row_counts(source.read(BIKE.table), "create_at")


@pytest.mark.parametrize("arrange", [deduplicate, compact])
def test_expire_drops_hourly_and_daily_partitions_without_rewriting_data(
    spark, warehouse, arrange
):
    append(
        warehouse, BIKE, make_bike_df(spark, EXPIRED_TIMESTAMPS + RETAINED_TIMESTAMPS)
    )
    arrange(warehouse)
    snapshot_before = warehouse.snapshot()
    unused_paths_before = set(warehouse.unused_paths())
    expire(warehouse, date(2025, 1, 2))

    assert read_timestamps(warehouse) == to_multiset(*zip(RETAINED_TIMESTAMPS))
    assert read_timestamps(snapshot_before) == to_multiset(
        *zip(EXPIRED_TIMESTAMPS + RETAINED_TIMESTAMPS)
    )
    assert set(warehouse.read(BIKE.table).inputFiles()) < set(
        snapshot_before.read(BIKE.table).inputFiles()
    )
    assert any(
        BIKE.table in path
        for path in set(warehouse.unused_paths()) - unused_paths_before
    )


def test_expire_removes_only_old_rows_from_appends_and_is_idempotent(spark, warehouse):
    append(
        warehouse, BIKE, make_bike_df(spark, EXPIRED_TIMESTAMPS + RETAINED_TIMESTAMPS)
    )
    compact(warehouse)
    append(
        warehouse,
        BIKE,
        make_bike_df(spark, EXPIRED_TIMESTAMPS + RETAINED_TIMESTAMPS).selectExpr(
            "*", "'new' AS late"
        ),
    )
    expire(warehouse, date(2025, 1, 2))
    expected = [
        (timestamp, late_value)
        for timestamp in RETAINED_TIMESTAMPS
        for late_value in (None, "new")
    ]
    assert collect_row_counts(
        warehouse.read(BIKE.table), "create_at", "late"
    ) == to_multiset(*expected)

    version = warehouse.snapshot().version
    expire(warehouse, date(2025, 1, 2))
    assert warehouse.snapshot().version == version


def test_fully_expired_table_preserves_schema(spark, warehouse):
    append(warehouse, BIKE, make_bike_df(spark, EXPIRED_TIMESTAMPS))
    expire(warehouse, date(2025, 1, 2))
    assert warehouse.read(BIKE.table).columns == list(
        BIKE.columns
    ) and not read_timestamps(warehouse)


def test_large_daily_partition_from_single_file_is_split_by_size(
    spark, warehouse, monkeypatch
):
    docks = [
        {"sbike_spot_id": f"{dock:081}", "create_at": at(1, day=1 + dock % 2)}
        for dock in range(1000)
    ]
    append(warehouse, BIKE, make_bronze_df(spark, BIKE, docks).coalesce(1))
    monkeypatch.setattr("areapulse.plans.maintenance._TEXT_BYTES_PER_FILE", 10_000)
    expire(warehouse, date(2025, 1, 2))

    assert len(warehouse.read(BIKE.table).inputFiles()) == 5
    assert collect_row_counts(warehouse.read(BIKE.table)) == collect_row_counts(
        make_bronze_df(spark, BIKE, docks[1::2])
    )
