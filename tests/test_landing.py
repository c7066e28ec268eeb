"""Test batch and streaming ingestion of the batches a collector writes to the landing zone."""

import os
from datetime import datetime
from pathlib import Path

import pytest

from areapulse.feeds import PARKING
from areapulse.plans.ingest import QUARANTINE, load_documents
from areapulse.plans.runs import build_run_log
from areapulse.sources.folders import OwnedFolder
from areapulse.sources.inputs import list_batches, read_payloads
from areapulse.sources.landing import land_batch, land_payloads
from areapulse.streaming.landing import start_ingest_stream
from tests.support import (
    area_list,
    at,
    to_multiset,
    make_response_body,
    write_area_list,
    make_payload_df,
    collect_row_counts,
)


def make_responses_df(spark, hour, minutes=(1, 2)):
    rows = [
        (
            "A",
            datetime(2025, 1, 1, hour, minute),
            make_response_body(PRK_STTS={"PRK_CD": "P"}),
        )
        for minute in minutes
    ]
    return spark.createDataFrame(
        rows, "area_id string, fetched_at timestamp_ntz, body string"
    )


def test_stream_skips_batches_already_ingested_by_batch_load(spark, warehouse, inbox):
    write_area_list(inbox, "A")
    land_batch(make_responses_df(spark, 13), inbox, 1)
    load_documents(
        warehouse, read_payloads(spark, inbox), area_list(spark, "A"), [PARKING]
    )
    land_batch(make_responses_df(spark, 14), inbox, 2)
    start_ingest_stream(warehouse, inbox).awaitTermination()

    assert collect_row_counts(warehouse.read(PARKING.table), "create_at") == {
        (at(13, 2),): 2,
        (at(14, 2),): 2,
    }
    assert len(collect_row_counts(read_payloads(spark, inbox), "fetch_id")) == 4


def test_stream_starts_on_empty_directory_and_picks_up_area_list_changes(
    spark, warehouse, inbox
):
    Path(inbox, "area_payloads.parquet").mkdir(parents=True)
    write_area_list(inbox, "other")
    query = start_ingest_stream(warehouse, inbox, interval="1 second")
    try:
        land_batch(make_responses_df(spark, 12), inbox, 0)
        query.processAllAvailable()
        write_area_list(inbox, "A")
        land_batch(make_responses_df(spark, 13), inbox, 1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_row_counts(
        warehouse.read(PARKING.table), "area_cd", "create_at"
    ) == {("A", at(13, 2)): 2}
    assert collect_row_counts(warehouse.read(QUARANTINE), "reason", "create_at") == {
        ("unlisted", at(12, 2)): 2
    }


def test_land_batch_rejects_duplicate_batch_id(spark, inbox):
    land_batch(make_responses_df(spark, 13), inbox, 1)
    with pytest.raises(FileExistsError):
        land_batch(make_responses_df(spark, 14), inbox, 1)
    assert collect_row_counts(
        read_payloads(spark, inbox), "batch_id", "fetched_at"
    ) == to_multiset((1, at(13, 1)), (1, at(13, 2)))


def test_batch_split_across_micro_batches_is_fully_loaded_with_one_timestamp(
    spark, warehouse, inbox
):
    write_area_list(inbox, "A")
    land_batch(make_responses_df(spark, 13, range(8)).repartition(4), inbox, 1)
    start_ingest_stream(warehouse, inbox, files_per_delivery=1).awaitTermination()
    assert collect_row_counts(warehouse.read(PARKING.table), "create_at") == {
        (at(13, 7),): 8
    }


def test_incremental_load_does_not_read_unchanged_batches(spark, warehouse, inbox):
    def load():
        listings = list_batches(spark, inbox)
        load_documents(
            warehouse,
            read_payloads(spark, inbox),
            area_list(spark, "A"),
            [PARKING],
            listings,
        )

    land_batch(make_responses_df(spark, 13), inbox, 1)
    load()
    # Corrupt the loaded files so any re-read fails, preserving their names, sizes and timestamps.
    for path in Path(inbox).rglob("part-*"):
        file_stat = path.stat()
        path.write_bytes(bytes(file_stat.st_size))
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    land_batch(make_responses_df(spark, 14), inbox, 2)
    load()
    late_payload_df = make_payload_df(
        spark, [(2, "A", at(14), make_response_body(PRK_STTS={"PRK_CD": "Q"}))]
    ).drop("batch_id")
    late_payload_df.write.parquet(
        f"{inbox}/area_payloads.parquet/batch_id=2", mode="append"
    )
    load()
    assert collect_row_counts(warehouse.read(PARKING.table), "create_at") == {
        (at(13, 2),): 2,
        (at(14, 2),): 3,
    }


def test_restart_lands_remaining_batches_in_full_without_duplicates(
    spark, inbox, monkeypatch
):
    payloads_df = make_payload_df(
        spark, [(hour % 3, "A", at(hour), None) for hour in range(9)]
    )
    original_move_to = OwnedFolder.move_to

    def move_then_interrupt(folder, path, entry):
        original_move_to(folder, path, entry)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(OwnedFolder, "move_to", move_then_interrupt)
        land_payloads(payloads_df, inbox)
    assert collect_row_counts(read_payloads(spark, inbox), "batch_id") == {(0,): 3}
    for _ in range(2):
        land_payloads(payloads_df, inbox)
        assert collect_row_counts(
            read_payloads(spark, inbox), *payloads_df.columns
        ) == collect_row_counts(payloads_df)


def test_run_log_numbers_reruns_and_reports_missed_hours_across_dst_gap(spark):
    day = "2025-03-09"
    fetches = [
        (5, "00:59:50", "é"),
        (5, "01:00:20", None),
        (4, "02:30:00", ""),
        (3, "02:30:00", ""),
        (6, "03:00:00", ""),
    ]
    run_log_df = build_run_log(
        make_payload_df(
            spark,
            [
                *(
                    (batch_id, "A", f"{day}-{time}", body)
                    for batch_id, time, body in fetches
                ),
                (7, "A", "x", ""),
            ],
        )
    )
    assert collect_row_counts(run_log_df) == to_multiset(
        (5, 2, 2, f"{day}-01:00:20", 30, f"{day}-00:00:00", 1, None),
        (3, 1, 0, f"{day}-02:30:00", 0, f"{day}-02:00:00", 1, f"{day}-01:00:00"),
        (4, 1, 0, f"{day}-02:30:00", 0, f"{day}-02:00:00", 2, f"{day}-01:00:00"),
        (6, 1, 0, f"{day}-03:00:00", 0, f"{day}-03:00:00", 1, None),
        (7, 1, 0, "x", None, None, None, None),
    )
