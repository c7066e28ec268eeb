"""Tests that newly ingested rows and the history they are merged with are shuffled only once."""

from areapulse.feeds import BIKE
from areapulse.plans.refresh import hourly_refresh
from areapulse.sources.tables import Transaction
from tests.support import (
    append,
    area_list,
    at,
    to_multiset,
    make_bronze_df,
    make_response_body,
    make_payload_df,
    get_executed_plan,
    collect_row_counts,
)


def test_each_hourly_run_shuffles_its_bronze_rows_once(spark, warehouse, monkeypatch):
    append(
        warehouse,
        BIKE,
        make_bronze_df(
            spark, BIKE, [{"sbike_spot_id": "old", "create_at": at(10)}] * 2
        ),
    )
    shuffle_counts = []
    original_write = Transaction._write

    def spy_write(txn, name, df, *partition_cols):
        if partition_cols:
            shuffle_counts.append(get_executed_plan(df).count("ShuffleQueryStage"))
        return original_write(txn, name, df, *partition_cols)

    monkeypatch.setattr(Transaction, "_write", spy_write)
    for batch_id in (1, 2):
        payloads_df = make_payload_df(
            spark,
            [
                (
                    batch_id,
                    "A",
                    at(10, batch_id),
                    make_response_body(SBIKE_STTS={"SBIKE_SPOT_ID": "new"}),
                )
            ],
        )
        hourly_refresh(warehouse, payloads_df, area_list(spark, "A"), [BIKE], models=[])
    assert shuffle_counts == [1, 1]
    assert collect_row_counts(
        warehouse.read(BIKE.table), "sbike_spot_id", "create_at"
    ) == to_multiset(("old", at(10)), ("new", at(10, 1)))
