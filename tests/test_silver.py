"""Tests for the silver models and latest-batch selection."""

import pytest

from areapulse.feeds import CHARGER, EVENT, POPULATION, ROAD, ROAD_SPEED_COLUMN, WEATHER
from areapulse.plans import silver
from areapulse.plans.dedup import deduplicate
from areapulse.plans.operations import areas_missing_from_silver
from tests.support import (
    append,
    area_list,
    at,
    to_multiset,
    make_bronze_df,
    collect_row_counts,
)


def chargers(spark, *rows):
    return make_bronze_df(
        spark,
        CHARGER,
        [
            dict(zip(["area_cd", "stat_id", "create_at"], row, strict=True))
            for row in rows
        ],
    )


def make_road_df(spark, *rows):
    return make_bronze_df(
        spark,
        ROAD,
        [
            dict(zip(["area_cd", ROAD_SPEED_COLUMN, "create_at"], row, strict=True))
            for row in rows
        ],
    )


def make_charger_only_sources(spark, charger_df):
    return {
        feed: make_bronze_df(spark, feed, [])
        for feed in silver.source_feeds(silver.MODELS)
    } | {CHARGER: charger_df}


def test_latest_batch_is_table_wide_unless_per_area_is_set(spark):
    charger_df = chargers(
        spark,
        ("A", "a", at(10)),
        ("B", "old", at(10)),
        ("B", "b", at(11)),
        (None, "n", at(12)),
    )
    road_df = make_road_df(spark, ("A", "10", at(8)), ("B", "20", at(9)))
    assert collect_row_counts(
        silver.charger_traffic(charger_df, road_df), "charger_id", "road_speed"
    ) == to_multiset(("b", "20"))

    per_area_df = silver.charger_traffic(charger_df, road_df, per_area=True)
    assert collect_row_counts(
        per_area_df, "charger_id", "road_speed", "charger_at", "road_at"
    ) == to_multiset(("a", "10", at(10), at(8)), ("b", "20", at(11), at(9)))
    missing_areas_df = areas_missing_from_silver(
        make_charger_only_sources(spark, charger_df), area_list(spark, "A", "B", "C")
    )
    assert collect_row_counts(
        missing_areas_df.filter("model = 'silver_charger_traffic'"),
        "area_id",
        "last_seen",
        "newest_batch",
    ) == to_multiset(("A", at(10), at(11)), ("C", None, at(11)))


def test_join_fans_out_keeps_unmatched_rows_and_drops_duplicates(spark):
    weather_rows = [
        {"area_cd": area, "create_at": at(10), "temp": "1"} for area in "AAB"
    ]
    event_rows = [
        {"area_cd": "A", "create_at": at(9), "event_nm": name}
        for name in ("fair", "fair", "Fair", None)
    ]
    joined_df = silver.weather_event(
        make_bronze_df(spark, WEATHER, weather_rows),
        make_bronze_df(spark, EVENT, event_rows),
    )
    assert collect_row_counts(joined_df, "area_cd", "event_count") == to_multiset(
        ("A", "fair"), ("A", "Fair"), ("A", None), ("B", None)
    )


def test_congestion_labels_are_mapped_to_numbers_before_deduplication(spark):
    labels = ["여유", "보통", "약간 붐빔", "붐빔", "약간붐빔", None]
    population_rows = [
        {"area_cd": "A", "create_at": at(10), "area_congest_lvl": label}
        for label in labels
    ]
    joined_df = silver.traffic_population(
        make_road_df(spark, ("A", "10", at(10))),
        make_bronze_df(spark, POPULATION, population_rows),
    )
    assert collect_row_counts(
        joined_df, "area_congest_lvl", "country_code"
    ) == to_multiset(*((level, "KR-11") for level in (1, 2, 3, 4, None)))


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        pytest.param(
            [
                ("A", "a", at(10)),
                ("A", "a", at(10, 30)),
                ("A", "new", at(10, 30)),
                ("B", "b", at(10)),
            ],
            "new",
            id="a rerun leaves only its new keys",
        ),
        pytest.param(
            [
                ("A", "early", at(1)),
                ("A", "undated", "1999"),
                *(
                    (area, "s", at(hour, minute))
                    for hour in range(2, 9)
                    for area, minute in ((None, 0), ("A", 5))
                ),
            ],
            "early",
            id="the last hours keep no row with an area",
        ),
        pytest.param(
            [("A", "dated", at(10)), ("A", "undated", "soon")],
            "undated",
            id="an invalid stamp sorts last",
        ),
    ],
)
def test_latest_batch_is_selected_after_deduplication(spark, warehouse, rows, expected):
    history = make_charger_only_sources(spark, chargers(spark, *rows))
    model = silver.CHARGER_TRAFFIC
    silver.rebuild_from_history(warehouse, history)
    assert collect_row_counts(warehouse.read(model.name), "charger_id") == to_multiset(
        (expected,)
    )

    for feed in model.sources:
        append(warehouse, feed, history[feed])
    deduplicate(warehouse)
    silver.refresh_silver(warehouse, [model])
    assert collect_row_counts(warehouse.read(model.name), "charger_id") == to_multiset(
        (expected,)
    )


def test_rebuild_overwrites_table_and_sets_table_and_column_descriptions(
    spark, warehouse
):
    model = silver.CHARGER_TRAFFIC
    for station_id in ("old", "new"):
        silver.rebuild(
            warehouse,
            make_charger_only_sources(
                spark, chargers(spark, ("A", station_id, at(10)))
            ),
            [model],
        )
    silver_df = warehouse.read(model.name)
    assert collect_row_counts(silver_df, "charger_id") == to_multiset(("new",))
    assert warehouse.snapshot().tables[model.name].description == model.description
    assert all(
        column.metadata["comment"] == silver.COLUMN_DESCRIPTIONS[column.name]
        for column in silver_df.schema
    )
