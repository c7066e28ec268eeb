"""Test that the hourly refresh produces the same tables regardless of batch arrival order or interruptions."""

import pytest
from pyspark.sql import functions as F

from areapulse.plans.refresh import hourly_refresh
from areapulse.plans.silver import EVENT_POPULATION
from areapulse.sources.folders import Folder
from areapulse.sources.warehouse import Warehouse
from tests.support import (
    area_list,
    at,
    to_multiset,
    make_response_body,
    make_payload_df,
    collect_row_counts,
)


def make_fetch(batch_id, area_id, fetched_at, event_name, population):
    return (
        batch_id,
        area_id,
        fetched_at,
        make_response_body(
            EVENT_STTS={"EVENT_NM": event_name},
            LIVE_PPLTN_STTS=[{"AREA_PPLTN_MAX": population}],
        ),
    )


FETCHES = [
    make_fetch(1, "A", at(10), "fair", 100),
    (1, "B", at(10), ""),
    make_fetch(2, "A", at(11), "fair", 200),
    make_fetch(3, "A", at(11, 30), "fair", 300),
    make_fetch(3, "B", at(11, 30), "race", 400),
]


def refresh(warehouse, batch_ids=(1, 2, 3)):
    spark, model = warehouse.spark, EVENT_POPULATION
    payloads_df = make_payload_df(spark, FETCHES).filter(
        F.col("batch_id").isin(*batch_ids)
    )
    hourly_refresh(
        warehouse, payloads_df, area_list(spark, "A", "B"), model.sources, [model]
    )


def snapshot_warehouse(warehouse):
    snapshot = warehouse.snapshot()
    return {
        name: sorted(map(repr, snapshot.read(name).collect()))
        for name in snapshot.tables
    }


@pytest.fixture(scope="module")
def loaded_at_once(spark):
    warehouse = Warehouse.in_scratch(spark)
    refresh(warehouse)
    assert collect_row_counts(
        warehouse.read(EVENT_POPULATION.name), "event_nm", "area_ppltn_max"
    ) == to_multiset(("race", "400"))
    return snapshot_warehouse(warehouse)


def test_late_arriving_batches_are_not_treated_as_latest(warehouse, loaded_at_once):
    for batch_id in (3, 2, 1):
        refresh(warehouse, [batch_id])
    assert snapshot_warehouse(warehouse) == loaded_at_once


@pytest.mark.parametrize("finished_steps", [0, 1, 2])
def test_restart_completes_interrupted_run(
    warehouse, loaded_at_once, monkeypatch, finished_steps
):
    original_publish = Folder.publish

    def publish_or_interrupt(folder, name, text):
        if len(folder.names()) == finished_steps:
            raise KeyboardInterrupt
        original_publish(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "publish", publish_or_interrupt)
        refresh(warehouse)
    assert EVENT_POPULATION.name not in warehouse.snapshot().tables

    refresh(warehouse)
    assert snapshot_warehouse(warehouse) == loaded_at_once
