"""Test the physical plan properties that the jobs rely on to scale."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from areapulse.feeds import BIKE, POPULATION
from areapulse.operators.dedup import deduplicate_hourly
from areapulse.operators.joins import join_group_summary
from areapulse.operators.layout import repartition_scan
from areapulse.plans import bronze_audits, population, silver
from areapulse.plans.dedup import deduplicate
from areapulse.sources.inputs import read_bronze
from areapulse.sources.scratch import materialize
from tests.support import (
    append,
    at,
    make_bronze_df,
    get_executed_plan,
    collect_row_counts,
)


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def test_deduplication_shuffles_once_after_partial_aggregation(spark, sample_dir):
    plan = get_executed_plan(
        deduplicate_hourly(read_bronze(spark, sample_dir, BIKE), BIKE.key)
    )
    assert plan.count("Exchange") == 1
    assert "partial_min" in plan.split("Exchange")[1]


@pytest.fixture
def hot_rows(spark):
    """Yield a DataFrame where half the rows share one ``key``, with AQE thresholds scaled down to kilobytes."""
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with settings(spark, skew_conf):
        yield spark.range(60_000, numPartitions=8).withColumn(
            "key", F.when(F.col("id") >= 30_000, F.col("id"))
        )


def test_join_group_summary_splits_skewed_partition(hot_rows):
    assert "skew=true" in get_executed_plan(
        join_group_summary(hot_rows, hot_rows.groupBy("key").count(), ["key"])
    )


@pytest.mark.parametrize("per_area", [False, True])
@pytest.mark.parametrize(
    "model",
    [silver.EVENT_POPULATION, silver.WEATHER_EVENT],
    ids=lambda model: model.name,
)
def test_silver_join_splits_skewed_area_on_either_side(hot_rows, model, per_area):
    column_exprs = {
        "area_cd": F.expr("coalesce(key, 0)"),
        "event_nm": F.col("id"),
        "create_at": F.lit(at(10)),
    }
    source_dfs = [
        hot_rows.select(
            *(
                column_exprs.get(name, F.lit(None)).cast("string").alias(name)
                for name in feed.columns
            )
        )
        for feed in model.sources
    ]
    skew_join_types = re.findall(
        r"SortMergeJoin\(skew=true\) .*, (\w+)",
        get_executed_plan(model.build(*source_dfs, per_area)),
    )
    assert {"Inner", "LeftOuter"} & set(skew_join_types)


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_executed_plan(population.run_top_crowded_areas(spark, sample_dir)),
    )


def test_reports_prune_unused_list_columns(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(
            population.hourly_crowds(read_bronze(spark, sample_dir, POPULATION))
        )
    assert re.search(r"ReadSchema: struct<[^>]*area_ppltn_max:string>", plan)


@pytest.mark.parametrize("model", silver.MODELS, ids=lambda model: model.name)
def test_latest_timestamp_filter_is_pushed_down_to_both_scans(spark, sample_dir, model):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(
            model.build(
                *(read_bronze(spark, sample_dir, feed) for feed in model.sources)
            )
        )
    assert len(re.findall(r"PushedFilters: \[[^]]*EqualTo\(create_at", plan)) >= 2


def test_multi_hour_write_creates_one_file_per_hour_and_one_for_invalid_timestamps(
    spark, warehouse
):
    timestamps = ["soon", *map(at, range(12))]
    docks = [
        {"sbike_spot_id": str(dock), "create_at": timestamp}
        for dock in range(20)
        for timestamp in timestamps
    ]
    append(warehouse, BIKE, make_bronze_df(spark, BIKE, docks).repartition(4))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        deduplicate(warehouse)

    snapshot = warehouse.snapshot()
    for hour, timestamp in zip(
        sorted(snapshot.tables[BIKE.table].hours), timestamps, strict=True
    ):
        (file,) = snapshot.read_hours(BIKE.table, [hour]).inputFiles()
        assert collect_row_counts(spark.read.parquet(file), "create_at") == {
            (timestamp,): 20
        }


def test_full_refresh_pushes_down_latest_hour_filter(spark, sample_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        "areapulse.operators.latest.checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or df,
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        silver.run_silver_full_refresh(spark, sample_dir)
    assert (
        sum(
            bool(
                re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(create_at", plan)
            )
            for plan in plans
        )
        >= 5
    )


def test_conflict_report_scans_each_table_once(spark, sample_dir):
    assert (
        get_executed_plan(
            bronze_audits.run_dedup_conflict_report(spark, sample_dir)
        ).count("FileScan")
        == 9
    )


def test_size_estimates_stay_bounded_across_iterative_self_joins(spark):
    df = spark.range(10)
    for _ in range(3):
        df = materialize(df.join(df, "id").join(df, "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 100_000


def test_repartition_scan_skips_shuffle_with_enough_partitions(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert "Exchange" not in get_executed_plan(repartition_scan(df))


@pytest.mark.parametrize("copies", [1, 500])
def test_conflict_report_partitions_by_size_and_joins_only_for_skewed_keys(
    spark, copies
):
    observations = [("A", at(10)), ("B", at(10)), ("B", at(10, 5))]
    docks = [
        (str(dock), *observation) for dock in range(400) for observation in observations
    ]
    docks += [(None, area, at(11)) for area in (None, None, *"C" * copies)]
    bike_df = make_bronze_df(
        spark, BIKE, [dict(zip(BIKE.columns[:3], dock, strict=True)) for dock in docks]
    )
    report_df = bronze_audits.dedup_conflicts({BIKE: bike_df}, task_bytes=10_000)

    plan = get_executed_plan(report_df)
    assert int(re.search(r"shufflepartitionidpassthrough\(.*, (\d+)\)", plan)[1]) >= 12
    assert ("Inner" in plan) == (copies > 1)
    expected = [
        ("B", "other_area", 400),
        ("B", "later", 400),
        (None, "same_area", 1),
        ("C", "other_area", copies),
    ]
    assert collect_row_counts(report_df.drop("table_name")) == dict.fromkeys(
        expected, 1
    )
