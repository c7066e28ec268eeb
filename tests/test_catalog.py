"""Tests for publishing tables to the catalog so other Spark sessions can read them by name."""

import pytest

from areapulse.descriptions import COLUMN_DESCRIPTIONS, TABLE_DESCRIPTIONS
from areapulse.feeds import CHARGER
from areapulse.plans.catalog import run_publish_catalog
from areapulse.plans.catalog_sql import PUBLISHED_COLUMN_COMPLETENESS
from areapulse.plans.dedup import deduplicate
from areapulse.plans.ingest import load_documents
from areapulse.sources.inputs import register_bronze_history
from areapulse.sources.warehouse import Warehouse
from tests.support import (
    area_list,
    assert_matches_sql,
    at,
    to_multiset,
    make_response_body,
    append_table_file,
    make_payload_df,
    collect_row_counts,
    make_string_table,
)


def test_view_tracks_table_with_descriptions_and_recovers_from_failed_publish(
    spark, tmp_path, inbox, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), "followed")
    reader_session = spark.newSession()
    view_name = f"followed.{CHARGER.table}"

    def assert_published(*stations):
        assert collect_row_counts(
            reader_session.table(view_name), "stat_id"
        ) == to_multiset(*((station,) for station in stations))
        assert (
            reader_session.catalog.getTable(view_name).description
            == TABLE_DESCRIPTIONS[CHARGER]
        )
        assert (
            reader_session.catalog.listColumns(view_name)[0].description
            == COLUMN_DESCRIPTIONS["stat_id"]
        )

    append_table_file(
        inbox,
        CHARGER.table,
        make_string_table(
            CHARGER.columns[:3], [{"stat_id": "old", "create_at": at(9)}] * 2
        ),
    )
    register_bronze_history(warehouse, inbox, [CHARGER])
    assert_published("old", "old")

    payloads_df = make_payload_df(
        spark,
        [
            (
                1,
                "A",
                at(10),
                make_response_body(CHARGER_STTS={"STAT_ID": "new", "LATE": 1}),
            )
        ],
    )
    load_documents(warehouse, payloads_df, area_list(spark, "A"), [CHARGER])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("areapulse.sources.warehouse.publish_views", lambda *_: 1 / 0)
        deduplicate(warehouse)
    assert_published("old", "old", "new")

    deduplicate(warehouse)
    assert_published("old", "new")
    state_views = collect_row_counts(
        spark.sql("SHOW VIEWS IN followed_states").filter("NOT isTemporary")
    )
    deduplicate(warehouse)
    assert (
        collect_row_counts(
            spark.sql("SHOW VIEWS IN followed_states").filter("NOT isTemporary")
        )
        == state_views
    )
    assert len(state_views) == len(warehouse.snapshot().tables)


def test_table_without_files_is_published_as_empty_view(spark, tmp_path):
    with Warehouse(spark, str(tmp_path), "bare").change() as transaction:
        transaction.create("numbers", spark.range(1).schema)
    assert (
        spark.table("bare.numbers").dtypes,
        spark.table("bare.numbers").collect(),
    ) == ([("id", "bigint")], [])


def test_published_views_match_hourly_job_output(spark, sample_dir):
    report_df = spark.createDataFrame(run_publish_catalog(spark, sample_dir).toArrow())
    assert_matches_sql(
        report_df.select("table_name", "column_name", "row_count", "filled"),
        PUBLISHED_COLUMN_COMPLETENESS,
        sample_dir,
    )
    assert collect_row_counts(
        report_df.filter("data_type != 'string'"), "column_name", "data_type"
    ) == to_multiset(("area_congest_lvl", "int"))
    assert report_df.filter(
        "table_description IS NULL OR table_name LIKE 'silver%' AND column_description IS NULL"
    ).isEmpty()
