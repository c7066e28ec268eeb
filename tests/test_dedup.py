"""Tests for full and incremental deduplication, which keep the first row per key and hour."""

import random

from pyspark.sql import functions as F

from areapulse.feeds import BIKE, EVENT
from areapulse.functions.clock import HOUR, INVALID_HOUR
from areapulse.operators.dedup import deduplicate_hourly, first_rows_by_hour
from areapulse.plans.dedup import deduplicate
from areapulse.sources.tables import Transaction
from tests.support import (
    append,
    at,
    to_multiset,
    make_bronze_df,
    get_executed_plan,
    collect_row_counts,
)


def dock(key, timestamp, area="A", **values):
    return {"sbike_spot_id": key, "area_cd": area, "create_at": timestamp, **values}


def test_keeps_first_row_per_key_and_hour(spark):
    expected_rows = [
        dock("S", at(10, 5), "B"),
        dock("S", at(11)),
        dock("S", at(10, 30, day=2)),
        dock("S", "2025-13-01-10:00:00"),
        *(dock(key, at(10, 40)) for key in ("s", "S ", "", None)),
    ]
    duplicate_rows = [
        dock("S", at(10, 59)),
        dock("S", at(11)),
        dock("S", "yesterday"),
        dock(None, at(10, 41)),
    ]
    deduped_df = deduplicate_hourly(
        make_bronze_df(spark, BIKE, duplicate_rows + expected_rows), BIKE.key
    )
    assert collect_row_counts(deduped_df) == collect_row_counts(
        make_bronze_df(spark, BIKE, expected_rows)
    )
    assert collect_row_counts(
        deduplicate_hourly(deduped_df, BIKE.key)
    ) == collect_row_counts(deduped_df)


def test_ties_keep_smallest_row_with_nulls_first_and_code_point_ordering(spark):
    rows = [
        dock("by area", at(10), "A"),
        dock("by area", at(10), None, sbike_spot_nm="z"),
        dock("by name", at(10), sbike_spot_nm="\N{GRINNING FACE}"),
        dock("by name", at(10), sbike_spot_nm="\N{FULLWIDTH TILDE}"),
    ]
    assert collect_row_counts(
        deduplicate_hourly(make_bronze_df(spark, BIKE, rows), BIKE.key)
    ) == collect_row_counts(make_bronze_df(spark, BIKE, rows[1::2]))


def test_same_event_name_at_different_places_is_not_a_duplicate(spark):
    rows = [
        {"event_nm": "fair", "event_place": place, "create_at": at(10)}
        for place in ("park", None, None)
    ]
    assert collect_row_counts(
        deduplicate_hourly(make_bronze_df(spark, EVENT, rows), EVENT.key), "event_place"
    ) == to_multiset(("park",), (None,))


def test_late_columns_are_dropped_by_default_and_never_filled_from_other_rows(
    spark, warehouse
):
    rows = [
        dock("S", at(10)),
        dock("S", at(10, 5), late="1"),
        dock("T", at(10), late="2"),
    ]
    bronze_df = make_bronze_df(spark, BIKE, rows, ["late"])
    append(warehouse, BIKE, bronze_df)
    deduplicate(warehouse, keep_late_columns=True)
    assert collect_row_counts(
        warehouse.read(BIKE.table), "sbike_spot_id", "late"
    ) == to_multiset(("S", None), ("T", "2"))

    append(warehouse, BIKE, bronze_df)
    deduplicate(warehouse)
    assert tuple(warehouse.read(BIKE.table).columns) == BIKE.columns


def test_incremental_dedup_matches_full_dedup(spark, warehouse):
    rng = random.Random(2)
    timestamps = [
        "",
        "soon",
        *(at(hour, minute) for hour in range(20) for minute in (0, 30)),
    ]
    rows = [
        dock(
            rng.choice(["S", "T", None]),
            rng.choice(timestamps),
            rng.choice(["A", "B", None]),
        )
        for _ in range(90)
    ]
    for start in range(0, len(rows), 30):
        append(warehouse, BIKE, make_bronze_df(spark, BIKE, rows[start : start + 30]))
        deduplicate(warehouse)
    assert collect_row_counts(warehouse.read(BIKE.table)) == collect_row_counts(
        deduplicate_hourly(make_bronze_df(spark, BIKE, rows), BIKE.key)
    )


def test_only_affected_hour_partitions_are_rewritten(spark, warehouse):
    append(
        warehouse,
        BIKE,
        make_bronze_df(
            spark,
            BIKE,
            [dock("S", at(10, 30)), dock("S", at(11, 30)), dock("S", "soon")],
        ),
    )
    deduplicate(warehouse)
    partitions_before = warehouse.snapshot().tables[BIKE.table].hours
    append(
        warehouse,
        BIKE,
        make_bronze_df(spark, BIKE, [dock("S", at(11, 5)), dock("T", at(11, 50))]),
    )
    deduplicate(warehouse)
    snapshot = warehouse.snapshot()
    deduplicate(warehouse)

    assert INVALID_HOUR in partitions_before
    assert [
        hour
        for hour, path in snapshot.tables[BIKE.table].hours.items()
        if path != partitions_before[hour]
    ] == [max(partitions_before)]
    assert collect_row_counts(
        snapshot.read(BIKE.table), "sbike_spot_id", "create_at"
    ) == to_multiset(
        ("S", at(10, 30)), ("S", at(11, 5)), ("T", at(11, 50)), ("S", "soon")
    )
    assert warehouse.snapshot().version == snapshot.version


def test_dropped_late_column_values_are_not_restored_when_column_reappears(
    spark, warehouse
):
    for hour, keep_late_columns in ((10, True), (11, False), (12, True)):
        append(
            warehouse,
            BIKE,
            make_bronze_df(
                spark, BIKE, [dock("S", at(hour), late=str(hour))], ["late"]
            ),
        )
        deduplicate(warehouse, keep_late_columns=keep_late_columns)
    expected = to_multiset((at(10), None), (at(11), None), (at(12), "12"))
    assert (
        collect_row_counts(warehouse.read(BIKE.table), "create_at", "late") == expected
    )


def test_dedup_and_partitioned_write_use_a_single_shuffle(
    spark, warehouse, monkeypatch
):
    append(
        warehouse,
        BIKE,
        make_bronze_df(
            spark, BIKE, [dock(key, at(hour)) for key in "SST" for hour in range(3)]
        ),
    )
    plans, original_write = [], Transaction._write

    def capture_plan_and_write(transaction, table_name, df, *args):
        plans.append(get_executed_plan(df))
        return original_write(transaction, table_name, df, *args)

    monkeypatch.setattr(Transaction, "_write", capture_plan_and_write)
    deduplicate(warehouse)
    assert [plan.count("ShuffleQueryStage") for plan in plans] == [1]
    assert warehouse.read(BIKE.table).count() == 6


def test_large_hour_is_split_and_hot_key_is_aggregated_before_shuffle(spark):
    rows = [dock(str(key), at(10, minute)) for key in range(400) for minute in (0, 5)]
    rows += [dock(None, at(11), str(area)) for area in range(500)] + [
        dock("S", "soon"),
        dock("S", None),
    ]
    bronze_df = make_bronze_df(spark, BIKE, rows)
    deduped_df = first_rows_by_hour(bronze_df, BIKE.key, task_bytes=10_000)

    assert collect_row_counts(deduped_df.drop(HOUR)) == collect_row_counts(
        deduplicate_hourly(bronze_df, BIKE.key)
    )
    assert max(collect_row_counts(deduped_df, F.spark_partition_id()).values()) < 60
    assert (
        "partial_min"
        in get_executed_plan(deduped_df).split("Exchange hashpartitioning")[1]
    )
