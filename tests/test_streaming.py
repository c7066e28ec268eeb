"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import random
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from areapulse.feeds import BIKE, PARKING, POPULATION, ROAD
from areapulse.plans.silver import EVENT_POPULATION
from areapulse.sources.inputs import AREA_LIST, PAYLOADS
from areapulse.streaming import (
    crowds,
    crowds_sql,
    first_rows,
    first_rows_sql,
    landing,
    landing_sql,
)
from areapulse.streaming.runner import read_appended, stream_bronze, stream_payloads
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    append_table_file,
    collect_row_counts,
    make_string_table,
)


def sample(sample_dir, name):
    return pq.read_table(f"{sample_dir}/{name}.parquet")


def split_into_thirds(table):
    size = len(table) // 3 + 1
    return [table.slice(start, size) for start in range(0, len(table), size)]


def shuffle_rows(table):
    return table.take(random.Random(3).sample(range(len(table)), len(table)))


def split_batches_out_of_order(table):
    """Split payloads into two micro-batches, with the later fetch batches first."""
    batch_ids = pc.unique(table.sort_by("fetched_at")["batch_id"])
    return [
        table.filter(pc.is_in(table["batch_id"], ids))
        for ids in (batch_ids[len(batch_ids) // 2 :], batch_ids[: len(batch_ids) // 2])
    ]


def remove_last_commit(checkpoint):
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    commits_dir = Path(urlparse(checkpoint).path) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def run_stream_with_redelivery(inbox, batches_by_table, start_query, checkpoint):
    """Restart the stream for each micro-batch, forcing a replay of the first one."""
    for batch_index, tables in enumerate(zip(*batches_by_table.values(), strict=True)):
        for name, table in zip(batches_by_table, tables, strict=True):
            append_table_file(inbox, name, table)
        query = start_query()
        query.awaitTermination()
        if batch_index == 0:
            remove_last_commit(checkpoint)
    return query


def count_state_rows(query):
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_documents_are_ingested_exactly_once(spark, sample_dir, warehouse, inbox):
    append_table_file(inbox, AREA_LIST, sample(sample_dir, AREA_LIST))
    run_stream_with_redelivery(
        inbox,
        {PAYLOADS: split_batches_out_of_order(sample(sample_dir, PAYLOADS))},
        lambda: landing.start_ingest_stream(warehouse, inbox),
        warehouse.checkpoint("load"),
    )
    assert_matches_sql(
        landing.rows_per_batch(warehouse.snapshot()),
        landing_sql.LOADED_ROWS_PER_BATCH,
        sample_dir,
    )


def test_silver_refresh_uses_event_time_not_arrival_order(
    spark, sample_dir, warehouse, inbox
):
    model = EVENT_POPULATION
    append_table_file(inbox, AREA_LIST, sample(sample_dir, AREA_LIST))
    run_stream_with_redelivery(
        inbox,
        {PAYLOADS: split_batches_out_of_order(sample(sample_dir, PAYLOADS))},
        lambda: landing.start_refresh_stream(warehouse, inbox, model.sources, [model]),
        warehouse.checkpoint("refresh"),
    )
    assert_matches_sql(
        warehouse.read(model.name),
        landing_sql.EVENT_POPULATION_OF_LOADED_ROWS,
        sample_dir,
    )


def test_fetches_are_counted_exactly_once(spark, sample_dir, warehouse, inbox):
    run_stream_with_redelivery(
        inbox,
        {PAYLOADS: split_into_thirds(shuffle_rows(sample(sample_dir, PAYLOADS)))},
        lambda: landing.start_fetch_health_stream(
            warehouse, stream_payloads(spark, inbox)
        ),
        warehouse.checkpoint(landing.FETCH_HEALTH),
    )
    assert_matches_sql(
        warehouse.read(landing.FETCH_HEALTH), landing_sql.FETCH_HEALTH, sample_dir
    )


def test_upsert_handles_out_of_order_rows(spark, sample_dir, warehouse, inbox):
    run_stream_with_redelivery(
        inbox,
        {
            PARKING.table: split_into_thirds(
                shuffle_rows(sample(sample_dir, PARKING.table))
            )
        },
        lambda: first_rows.start_upsert_stream(
            warehouse, stream_bronze(spark, inbox, PARKING), PARKING
        ),
        warehouse.checkpoint(PARKING.table),
    )
    assert_matches_sql(
        warehouse.read(PARKING.table), first_rows_sql.UPSERTED_PARKING_ROWS, sample_dir
    )


def test_older_rows_do_not_overwrite_area_state(spark, sample_dir, warehouse, inbox):
    run_stream_with_redelivery(
        inbox,
        {
            POPULATION.table: split_into_thirds(
                shuffle_rows(sample(sample_dir, POPULATION.table))
            )
        },
        lambda: crowds.start_area_state_stream(
            warehouse, stream_bronze(spark, inbox, POPULATION)
        ),
        warehouse.checkpoint(crowds.AREA_STATE),
    )
    assert_matches_sql(
        crowds.current_readings(warehouse), crowds_sql.LATEST_AREA_STATE, sample_dir
    )


def test_closed_windows_are_emitted_once_and_evicted_from_state(
    spark, sample_dir, inbox, tmp_path
):
    bike_table = sample(sample_dir, BIKE.table)
    output_path = str(tmp_path / "closed")
    query = run_stream_with_redelivery(
        inbox,
        {BIKE.table: split_into_thirds(bike_table.sort_by("create_at"))},
        lambda: first_rows.start_windowed_dedup_stream(
            output_path, stream_bronze(spark, inbox, BIKE), BIKE
        ),
        f"{output_path}/checkpoint",
    )
    assert_matches_sql(
        read_appended(spark, output_path), first_rows_sql.CLOSED_BIKE_HOURS, sample_dir
    )
    assert count_state_rows(query) < len(bike_table) / 10


def test_hourly_window_accepts_late_rows_until_watermark_closes_it(
    spark, inbox, tmp_path
):
    batches = [
        [("S", at(10, 30)), ("clock", at(12, 59))],
        [("S", at(10)), ("clock", at(13))],
        [("too late", at(10, 59)), ("in time", at(11))],
        [("clock", at(14))],
    ]
    tables = [
        make_string_table(
            BIKE.columns,
            [{"sbike_spot_id": key, "create_at": timestamp} for key, timestamp in rows],
        )
        for rows in batches
    ]
    expected = to_multiset(("S", at(10)), ("in time", at(11)))

    def start_query(output_path):
        return first_rows.start_windowed_dedup_stream(
            output_path, stream_bronze(spark, inbox, BIKE, files_per_delivery=1), BIKE
        )

    restarted_path = str(tmp_path / "restarted")
    uninterrupted_path = str(tmp_path / "unbroken")
    run_stream_with_redelivery(
        inbox,
        {BIKE.table: tables},
        lambda: start_query(restarted_path),
        f"{restarted_path}/checkpoint",
    )
    start_query(uninterrupted_path).awaitTermination()
    for output_path in (restarted_path, uninterrupted_path):
        assert (
            collect_row_counts(
                read_appended(spark, output_path), "sbike_spot_id", "create_at"
            )
            == expected
        )


def test_stream_stream_join_matches_rows_regardless_of_which_side_arrives_first(
    spark, sample_dir, inbox, tmp_path
):
    tables = {feed.table: sample(sample_dir, feed.table) for feed in (ROAD, POPULATION)}
    tagged_tables = [
        table.append_column("source", pa.repeat(name, len(table)))
        for name, table in tables.items()
    ]
    batches = split_into_thirds(
        shuffle_rows(
            pa.concat_tables(tagged_tables, promote_options="default")
        ).sort_by("create_at")
    )
    output_path = str(tmp_path / "pairs")
    query = run_stream_with_redelivery(
        inbox,
        {
            name: [batch.filter(pc.field("source") == name) for batch in batches]
            for name in tables
        },
        lambda: crowds.start_traffic_population_stream(
            output_path,
            stream_bronze(spark, inbox, ROAD),
            stream_bronze(spark, inbox, POPULATION),
        ),
        f"{output_path}/checkpoint",
    )
    assert_matches_sql(
        read_appended(spark, output_path),
        crowds_sql.TRAFFIC_POPULATION_PAIRS,
        sample_dir,
    )
    assert count_state_rows(query) < len(tables[ROAD.table]) / 2


def test_consecutive_congested_hours_alert_once_across_micro_batches(
    spark, warehouse, inbox
):
    batches = [
        [("A", at(21)), ("B", at(21)), ("A", at(22)), ("B", at(22)), ("A", at(23, 5))],
        [("A", at(23, 40)), ("A", at(0, day=2)), ("B", at(0, day=2))],
        [
            ("A", at(1, day=2)),
            ("B", at(1, day=2)),
            ("A", at(2, day=2)),
            ("B", at(2, 10, day=2)),
        ],
    ]
    tables = [
        make_string_table(
            POPULATION.columns,
            [
                {"area_cd": area, "create_at": timestamp, "area_congest_lvl": "붐빔"}
                for area, timestamp in rows
            ],
        )
        for rows in batches
    ]
    run_stream_with_redelivery(
        inbox,
        {POPULATION.table: tables},
        lambda: crowds.start_congestion_alert_stream(
            warehouse, stream_bronze(spark, inbox, POPULATION)
        ),
        warehouse.checkpoint(crowds.CONGESTION_ALERTS),
    )
    assert collect_row_counts(warehouse.read(crowds.CONGESTION_ALERTS)) == to_multiset(
        ("A", datetime(2025, 1, 1, 21), at(23, 5)),
        ("B", datetime(2025, 1, 2, 0), at(2, 10, day=2)),
    )
