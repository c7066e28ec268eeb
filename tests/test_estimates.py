"""Test that approximate aggregates meet their error bounds and models beat their baselines on holdout data."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import fmean

import numpy as np
import pytest

from areapulse.feeds import POPULATION, ROAD, ROAD_SPEED_COLUMN, WEATHER
from areapulse.plans import (
    facilities,
    facilities_sql,
    population_sql,
    predictions,
    rhythms,
    rhythms_sql,
    traffic,
    traffic_sql,
)
from tests.support import make_bronze_df, query


def test_approx_distinct_counts_are_within_five_percent(spark, sample_dir):
    exact_counts = {
        row[:2]: row[2:]
        for row in query(facilities_sql.EXACT_DISTINCT_KEYS, sample_dir)[1]
    }
    estimates = facilities.run_approx_distinct_facilities(spark, sample_dir).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        row_count, key_count = exact_counts[row.table_name, row.snap_date]
        assert (row.row_count, row.distinct_keys) == (
            row_count,
            pytest.approx(key_count, rel=0.05, abs=2),
        )


def test_approx_speed_quantiles_are_within_one_percent_rank_error(spark, sample_dir):
    speeds_by_hour = dict(
        query(
            f"SELECT snap_hour, list(speed) FROM {traffic_sql.LINK_READINGS} GROUP BY ALL",
            sample_dir,
        )[1]
    )
    estimates = traffic.run_approx_link_speed_quantiles(spark, sample_dir).collect()
    assert {row.snap_hour: row.speeds for row in estimates} == {
        hour: len(speeds) for hour, speeds in speeds_by_hour.items()
    }
    for row in estimates:
        speeds = np.array(speeds_by_hour[row.snap_hour])
        assert row.p10 <= row.p50 <= row.p90
        for quantile, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert value in speeds
            assert (speeds < value).sum() <= (quantile + 0.01) * len(speeds) + 1
            assert (speeds <= value).sum() >= (quantile - 0.01) * len(speeds) - 1


def split_train_test(samples):
    """Split samples into training and test sets, holding out the last 24 hours."""
    test_start = max(hour for _, hour in samples) - timedelta(hours=23)
    test = {
        (area, hour): value
        for (area, hour), value in samples.items()
        if hour >= test_start
    }
    return {key: value for key, value in samples.items() if key not in test}, test


def error(rows, label_col, prediction_col):
    return fmean(abs(row[label_col] - row[prediction_col]) for row in rows)


def test_population_forecast_beats_previous_hour_baseline(spark, sample_dir):
    sql = f"SELECT area_cd, snap_hour, people FROM {population_sql.HOURLY_HEAD_COUNTS}"
    counts = {(area, hour): count for area, hour, count in query(sql, sample_dir)[1]}
    lagged_counts = {
        (area, hour + timedelta(hours=1)): count
        for (area, hour), count in counts.items()
    }
    train, test = split_train_test(
        {
            key: (counts[key], lagged_counts[key])
            for key in counts.keys() & lagged_counts.keys()
        }
    )

    rows = predictions.run_predict_people_next_hour(spark, sample_dir).collect()
    assert sorted((row[:2], row[2:4]) for row in rows) == sorted(test.items())
    assert all(0 <= row.predicted < math.inf for row in rows)
    if len(train) >= 1000:
        assert error(rows, "people", "predicted") <= 0.85 * error(
            rows, "people", "previous_people"
        )


def test_speed_predictions_beat_area_mean_baseline(spark, sample_dir):
    speeds = query(f"FROM {traffic_sql.HOURLY_SPEEDS}", sample_dir)[1]
    train, test = split_train_test(
        {(area, hour): speed for area, hour, speed in speeds}
    )
    train_speeds_by_area = defaultdict(list)
    for (area, _), speed in train.items():
        train_speeds_by_area[area].append(speed)

    rows = predictions.run_predict_road_speed(spark, sample_dir).collect()
    expected = [
        (area, hour, speed)
        for (area, hour), speed in test.items()
        if area in train_speeds_by_area
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(
        row.baseline == pytest.approx(fmean(train_speeds_by_area[row.area_cd]))
        for row in rows
    )
    assert all(0 < row.predicted < math.inf for row in rows)
    if len(train) >= 1000:
        assert error(rows, "speed", "predicted") <= 0.7 * error(
            rows, "speed", "baseline"
        )


def make_hourly_series(spark, feed, column, value_fn, areas=range(3), hours=range(96)):
    """Build a bronze DataFrame with ``column`` set to ``value_fn(area, hour)``; hours are offsets from 2025-01-01."""
    timestamps = {
        hour: f"{datetime(2025, 1, 1) + timedelta(hours=hour):%Y-%m-%d-%H:%M:%S}"
        for hour in hours
    }
    rows = [
        {
            "area_cd": str(area),
            "create_at": timestamp,
            column: f"{value_fn(area, hour):.3f}",
        }
        for area in areas
        for hour, timestamp in timestamps.items()
    ]
    return make_bronze_df(spark, feed, rows)


def wave(area, hour):
    """Sample a noisy daily sine wave; the area determines its scale and which of four phases it has."""
    noise = random.Random(f"{area} {hour}").uniform(0.97, 1.03)
    return (
        100
        * (1 + area)
        * (2 + math.sin((hour - 6 * (area % 4)) * math.pi / 12))
        * noise
    )


def predicted(df):
    return {(row.area_cd, row.snap_hour): row.predicted for row in df.collect()}


def test_population_forecast_uses_only_past_hours(spark):
    def predict(value_fn):
        return predicted(
            predictions.predict_people_next_hour(
                make_hourly_series(spark, POPULATION, "area_ppltn_max", value_fn)
            )
        )

    baseline = predict(wave)
    with_surge = predict(
        lambda area, hour: wave(area, hour) * (1.5 if hour >= 80 else 1)
    )
    unchanged_hours = {
        hour
        for (area, hour), value in baseline.items()
        if with_surge[area, hour] == value
    }
    assert unchanged_hours == {datetime(2025, 1, 4, hour) for hour in range(9)}


def test_holdout_speeds_do_not_leak_into_model(spark):
    population_df = make_hourly_series(
        spark, POPULATION, "area_ppltn_max", wave, areas=range(2), hours=range(90)
    )

    def predict(holdout_scale):
        def compute_speed(area, hour):
            return 9000 / wave(area, hour) * (holdout_scale if hour >= 72 else 1)

        road_df = make_hourly_series(spark, ROAD, ROAD_SPEED_COLUMN, compute_speed)
        return predicted(
            predictions.predict_road_speed(
                road_df, population_df, make_bronze_df(spark, WEATHER, [])
            )
        )

    baseline = predict(1)
    assert len(baseline) == 3 * 24
    assert predict(3) == baseline


def test_clusters_explain_most_daily_profile_variance(spark, sample_dir):
    areas = sorted(query(rhythms_sql.MEANS_BY_HOUR_OF_DAY, sample_dir)[1])
    rows = sorted(rhythms.run_cluster_area_rhythms(spark, sample_dir).collect())
    assert [row[:2] for row in rows] == [area[:2] for area in areas]

    profiles = np.array([np.divide(means, fmean(means)) for *_, means in areas])
    labels = np.array([row.cluster_no for row in rows])
    if len(rows) >= 4:
        assert set(labels) == {0, 1, 2, 3}
        within_cluster_var = sum(
            profiles[labels == label].var(axis=0).sum() * (labels == label).mean()
            for label in range(4)
        )
        assert within_cluster_var <= 0.3 * profiles.var(axis=0).sum()


def test_areas_with_same_profile_share_cluster_regardless_of_scale_or_partitioning(
    spark,
):
    population_df = make_hourly_series(
        spark, POPULATION, "area_ppltn_max", wave, areas=range(12), hours=range(48)
    )
    clusters, repartitioned_clusters = (
        {
            int(row.area_cd): row.cluster_no
            for row in rhythms.cluster_daily_profiles(df).collect()
        }
        for df in (population_df, population_df.repartition(5))
    )
    assert sorted(clusters[area] for area in range(4)) == [0, 1, 2, 3]
    assert (
        clusters
        == repartitioned_clusters
        == {area: clusters[area % 4] for area in range(12)}
    )
