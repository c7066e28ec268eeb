"""Performance regression tests ensuring the hourly job's runtime and disk I/O stay proportional to its input."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from areapulse.feeds import BIKE, PARKING
from areapulse.functions.clock import HOUR
from areapulse.operators.dedup import first_rows_by_hour
from areapulse.plans.dedup import deduplicate
from areapulse.plans.ingest import load_documents
from areapulse.session import defaults
from areapulse.sources.folders import Folder
from areapulse.sources.inputs import PAYLOADS, register_bronze_history, read_payloads
from areapulse.sources.tables import Transaction
from tests.support import (
    append,
    area_list,
    at,
    to_multiset,
    make_bronze_df,
    make_response_body,
    append_table_file,
    make_payload_table,
    make_payload_df,
    get_executed_plan,
    collect_row_counts,
    make_string_table,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_each_table_reads_only_its_own_section_of_the_decoded_documents(
    spark, warehouse, monkeypatch
):
    plans = {}
    input_files = {}
    original_write = Transaction._write

    def spy_write(txn, name, df, *partition_cols):
        plans[name], input_files[name] = get_executed_plan(df), df.inputFiles()
        return original_write(txn, name, df, *partition_cols)

    monkeypatch.setattr(Transaction, "_write", spy_write)
    payloads_df = make_payload_df(
        spark,
        [
            (
                1,
                "A",
                at(10),
                make_response_body(
                    SBIKE_STTS={"SBIKE_SPOT_ID": "S"}, PRK_STTS={"PRK_CD": "P"}
                ),
            )
        ],
    )
    load_documents(warehouse, payloads_df, area_list(spark, "A"), [BIKE, PARKING])

    assert not any(
        "InMemoryTableScan" in plan or "MapInArrow" in plan for plan in plans.values()
    )
    assert (
        BIKE.section in plans[BIKE.table] and PARKING.section not in plans[BIKE.table]
    )
    assert input_files[BIKE.table] and not any(
        Folder(spark, file).exists() for file in input_files[BIKE.table]
    )
    assert collect_row_counts(
        warehouse.read(BIKE.table), "sbike_spot_id"
    ) == to_multiset(("S",))
    assert collect_row_counts(warehouse.read(PARKING.table), "prk_cd") == to_multiset(
        ("P",)
    )


def test_dedup_selects_first_rows_and_breaks_ties_with_a_single_sort(spark):
    docks = [
        ("by stamp", "A", at(10, 5), None),
        ("by stamp", "B", at(10), None),
        ("by area", "A", at(10), None),
        ("by area", None, at(10), "z"),
        (None, "A", at(10), "\N{GRINNING FACE}"),
        (None, "A", at(10), "\N{FULLWIDTH TILDE}"),
        ("undated", "A", "soon", None),
        ("undated", "B", None, None),
    ]
    docks = [dict(zip(BIKE.columns[:4], dock, strict=True)) for dock in docks]
    deduped_df = first_rows_by_hour(make_bronze_df(spark, BIKE, docks * 2), BIKE.key)

    assert collect_row_counts(deduped_df.drop(HOUR)) == collect_row_counts(
        make_bronze_df(spark, BIKE, docks[1::2])
    )
    plan = get_executed_plan(deduped_df)
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan


def test_hourly_partitions_use_zstd_without_dictionary_encoding(
    spark, warehouse, tmp_path
):
    append(
        warehouse,
        BIKE,
        make_bronze_df(
            spark,
            BIKE,
            [{"sbike_spot_id": str(key), "create_at": at(9)} for key in range(99)],
        ),
    )
    deduplicate(warehouse)
    (file,) = tmp_path.rglob(f"{HOUR}=*/*.parquet")
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    assert {
        (column["compression"], column["has_dictionary_page"]) for column in columns
    } == {("ZSTD", False)}


@pytest.mark.parametrize(
    ("chosen", "files_per_task"), [({}, 4), ({MAX_PARTITION_BYTES_KEY: "8m"}, 2)]
)
def test_history_dedup_uses_small_input_splits(
    spark, warehouse, inbox, monkeypatch, chosen, files_per_task
):
    for key in range(40):
        append_table_file(
            inbox,
            BIKE.table,
            make_string_table(
                BIKE.columns, [{"sbike_spot_id": str(key), "create_at": at(9)}]
            ),
        )
    register_bronze_history(warehouse, inbox, [BIKE])
    rows_per_partition = []

    def spy_first_rows_by_hour(df, key):
        rows_per_partition.extend(
            collect_row_counts(df, F.spark_partition_id()).values()
        )
        return first_rows_by_hour(df, key)

    monkeypatch.setattr(
        "areapulse.plans.dedup.first_rows_by_hour", spy_first_rows_by_hour
    )
    with defaults(spark, chosen):
        deduplicate(warehouse)
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) == chosen.get(
            MAX_PARTITION_BYTES_KEY
        )
    assert max(rows_per_partition) == files_per_task
    assert warehouse.read(BIKE.table).count() == 40


def test_ingest_output_file_size_does_not_grow_with_backlog(spark, warehouse, inbox):
    payloads = make_payload_table(
        [
            (1, "A", at(10), make_response_body(PRK_STTS={"PRK_CD": str(lot_id)}))
            for lot_id in range(128)
        ]
    )
    for index in range(len(payloads)):
        append_table_file(inbox, PAYLOADS, payloads.slice(index, 1))
    load_documents(
        warehouse, read_payloads(spark, inbox), area_list(spark, "A"), [PARKING]
    )

    rows_per_file = collect_row_counts(
        warehouse.read(PARKING.table), F.input_file_name()
    )
    assert rows_per_file.total() == 128 and max(rows_per_file.values()) <= 16
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None
