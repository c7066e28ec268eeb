"""Tests for report edge cases, using datasets small enough to verify by hand."""

import json
from datetime import date, datetime

import pytest

from areapulse.feeds import (
    BIKE,
    COMMERCE,
    EVENT,
    PARKING,
    POPULATION,
    ROAD,
    ROAD_SPEED_COLUMN,
    SUBWAY,
    WEATHER,
)
from areapulse.plans import (
    areas,
    bronze_audits,
    events,
    facilities,
    feed_health,
    operations,
    population,
    traffic,
)
from tests.support import area_list, at, to_multiset, make_bronze_df, collect_row_counts


@pytest.fixture
def table(spark):
    """Return a factory that builds a feed's bronze DataFrame from tuples of `create_at` and the named columns."""

    def build_df(feed, columns, *rows):
        return make_bronze_df(
            spark,
            feed,
            [
                dict(zip(["create_at", *columns.split()], row, strict=True))
                for row in rows
            ],
        )

    return build_df


def hour(hour_of_day, day=1):
    return datetime(2025, 1, day, hour_of_day)


def test_feed_gaps_are_checked_from_area_first_hour_to_latest_hour_of_any_listed_area(
    spark, table
):
    rows = [(at(1), "A"), (at(4), "A"), (at(6), "A"), (at(3), "B"), (at(9), "unlisted")]
    gaps_df = feed_health.feed_gaps(
        table(POPULATION, "area_cd", *rows), area_list(spark, "A", "B", "silent")
    )
    assert collect_row_counts(gaps_df) == to_multiset(
        ("A", hour(2), hour(3), 2, False),
        ("A", hour(5), hour(5), 1, False),
        ("B", hour(4), hour(6), 3, True),
        ("silent", hour(1), hour(6), 6, True),
    )


def test_completeness_flags_partial_hours_missing_hours_and_stale_feeds_but_not_nightly_downtime(
    table,
):
    def make_rows(days, hours, area_codes="A"):
        return [
            (at(hour_of_day, day=day), area)
            for day in days
            for hour_of_day in hours
            for area in area_codes
        ]

    missing_rows = {*make_rows([2], [10], "AB"), *make_rows([3], [4], "ABC")}
    tables = {
        ROAD: table(
            ROAD,
            "area_cd",
            *set(make_rows(range(1, 8), range(24), "ABC")) - missing_rows,
        ),
        COMMERCE: table(COMMERCE, "area_cd", *make_rows(range(1, 8), range(7, 23))),
        WEATHER: table(WEATHER, "area_cd", *make_rows([1], range(24))),
    }
    completeness_df = operations.hourly_completeness(tables)
    assert completeness_df.count() == 3 * 7 * 24
    assert collect_row_counts(
        completeness_df.filter("is_short"),
        "table_name",
        "snap_hour",
        "areas",
        "hours_skipped",
    ) == to_multiset(
        (ROAD.table, hour(10, day=2), 1, 0),
        (ROAD.table, hour(4, day=3), 0, 0),
        *(
            (
                WEATHER.table,
                hour(hours_skipped % 24, day=2 + hours_skipped // 24),
                0,
                hours_skipped,
            )
            for hours_skipped in range(6 * 24)
        ),
    )


def test_congestion_episode_spans_midnight_but_ends_at_missing_hour(table):
    rows = [
        (at(23), "A", "약간 붐빔", "5"),
        (at(0, day=2), "A", "붐빔", "-"),
        (at(2, day=2), "A", "붐빔", "0"),
    ]
    episodes_df = population.congestion_episodes(
        table(POPULATION, "area_cd area_congest_lvl area_ppltn_max", *rows)
    )
    assert collect_row_counts(episodes_df) == to_multiset(
        ("A", hour(23), hour(0, day=2), 2, 4, 5.0),
        ("A", hour(2, day=2), hour(2, day=2), 1, 4, None),
    )


def test_surge_baseline_is_trailing_seven_day_median(table):
    rows = [
        (at(9, day=day), "A", max_population)
        for day, max_population in ((1, "900"), (2, "300"), (8, "100"), (9, "300"))
    ]
    surges_df = population.detect_surges(
        table(POPULATION, "area_cd area_ppltn_max", *rows)
    )
    assert collect_row_counts(surges_df) == to_multiset(
        ("A", hour(9, day=9), 300.0, 200.0, 2, 1.5)
    )


def test_event_lift_counts_overlapping_events_once_and_ignores_reversed_periods(table):
    periods = [
        "2025-01-01~2025-01-03",
        "2025-01-02~2025-01-02",
        "2025-01-05~2025-01-04",
    ]
    lift_df = events.event_crowd_lift(
        table(
            EVENT,
            "area_cd event_period",
            *(("whenever", "A", period) for period in periods),
        ),
        table(
            POPULATION,
            "area_cd area_ppltn_max",
            *((at(9, day=day), "A", str(7 - day)) for day in range(2, 6)),
        ),
    )
    assert collect_row_counts(lift_df) == to_multiset(("A", 2, 2, 4.5, 2.5, 1.8))


def test_traffic_population_history_is_point_in_time_correct(table):
    history_df = traffic.traffic_population_history(
        table(
            ROAD, "area_cd", (at(1), "A"), (at(5, 10), "A"), (at(6), "A"), (at(7), "A")
        ),
        table(
            POPULATION,
            "area_cd",
            (at(2), "A"),
            (at(5, 20), "A"),
            (at(5, 40), "A"),
            (at(7), "A"),
        ),
    )
    assert collect_row_counts(history_df, "create_at", "population_at") == to_multiset(
        (at(1), None), (at(5, 10), at(2)), (at(6), at(5, 20)), (at(7), at(7))
    )


def test_correlation_is_null_for_constant_series(table):
    correlations_df = traffic.crowd_speed_correlation(
        table(
            POPULATION,
            "area_cd area_ppltn_max",
            *((at(n), "A", str(n + 1)) for n in range(13)),
        ),
        table(
            ROAD,
            f"area_cd {ROAD_SPEED_COLUMN}",
            *((at(n), "A", "0.1") for n in range(13)),
        ),
    )
    assert collect_row_counts(correlations_df) == to_multiset(
        ("A", 0, 13, None), ("A", 1, 12, None)
    )


def test_travel_times_are_directed_and_zero_between_areas_sharing_a_node(table):
    def make_link_row(area, start_node, end_node, speed):
        return (
            at(1),
            area,
            json.dumps(
                [
                    {
                        "START_ND_CD": start_node,
                        "END_ND_CD": end_node,
                        "DIST": "1000",
                        "SPD": speed,
                    }
                ]
            ),
        )

    rows = [
        make_link_row("A", "1", "2", "36"),
        make_link_row("B", "2", "3", "36"),
        make_link_row("B", "2", "3", "72"),
        make_link_row("C", "3", "4", "36"),
    ]
    travel_times_df = traffic.area_travel_times(
        table(ROAD, "area_cd road_traffic_stts", *rows)
    )
    assert collect_row_counts(travel_times_df) == to_multiset(
        ("A", "B", 0), ("B", "A", 0), ("B", "C", 0), ("C", "B", 0), ("A", "C", 50)
    )


def test_reverting_to_earlier_parking_fees_creates_new_version(table):
    rows = [
        (at(1), "P", None),
        (at(5), "P", None),
        (at(6), "P", ""),
        (at(6, 30), "P", "9"),
        (at(7), "P", None),
    ]
    versions_df = facilities.parking_fee_versions(table(PARKING, "prk_cd rates", *rows))
    assert collect_row_counts(
        versions_df, "version", "rates", "valid_from", "valid_to", "snapshots"
    ) == to_multiset(
        (1, None, at(1), at(6), 2), (2, "", at(6), at(7), 1), (3, None, at(7), None, 1)
    )


def test_bike_dock_flows_span_midnight_but_not_data_gaps(table):
    bike_counts = {
        at(22): "5",
        at(23): "7",
        at(0, day=2): "0",
        at(1, day=2): "-1",
        at(2, day=2): "9",
    }
    docks_df = table(
        BIKE,
        "sbike_spot_id sbike_parking_cnt",
        *((timestamp, "S", count) for timestamp, count in bike_counts.items()),
    )
    assert collect_row_counts(facilities.bike_dock_flows(docks_df)) == to_multiset(
        ("S", date(2025, 1, 1), 2, 0, 2.0, 0.0), ("S", date(2025, 1, 2), 2, 1, 0.0, 7.0)
    )


def test_lift_outage_starts_when_any_line_reports_it_and_ends_at_missing_hour(table):
    statuses = [(1, "Y"), (2, "Y"), (2, "N"), (3, "N"), (5, "N"), (6, None)]
    rows = [
        (at(hour_of_day), "S", json.dumps([{"ELVTR_NM": "L", "USE_YN": status}]))
        for hour_of_day, status in statuses
    ]
    outages_df = facilities.subway_lift_outages(
        table(SUBWAY, "sub_stn_nm sub_faciinfo", *rows)
    )
    assert collect_row_counts(outages_df) == to_multiset(("S", "L", 5, 3, 2, 2))


def test_overlap_groups_link_areas_transitively_by_valid_keys_shared_within_a_table(
    table,
):
    parking_rows = [
        (at(1), "B", "1"),
        (at(2), "C", "1"),
        (at(1), "A", "None"),
        (at(1), "B", "None"),
    ]
    bike_rows = [(at(1), "C", "2"), ("whenever", "D", "2"), (at(1), "A", "1")]
    tables = {
        PARKING: table(PARKING, "area_cd prk_cd", *parking_rows),
        BIKE: table(BIKE, "area_cd sbike_spot_id", *bike_rows),
    }
    assert collect_row_counts(areas.overlap_groups(tables)) == to_multiset(
        ("A", "A", 1), *((area, "B", 3) for area in "BCD")
    )


def test_dedup_conflicts_attribute_each_dropped_row_to_its_own_area(table):
    rows = [
        (at(1), "A", "P"),
        (at(1), "A", "P"),
        (at(1), "B", "P"),
        (at(1, 5), None, "P"),
        (at(2), "B", "P"),
    ]
    conflicts_df = bronze_audits.dedup_conflicts(
        {PARKING: table(PARKING, "area_cd prk_cd", *rows)}
    )
    assert collect_row_counts(conflicts_df.drop("table_name")) == to_multiset(
        ("A", "same_area", 1), ("B", "other_area", 1), (None, "later", 1)
    )


def test_key_variants_normalize_only_unicode_form_surrounding_spaces_and_ascii_case(
    table,
):
    keys = [
        "café",
        "Café ",
        "Café ",
        "cafe\N{COMBINING ACUTE ACCENT}",
        "CAFÉ",
        "café\t",
    ]
    variants_df = bronze_audits.key_spelling_variants(
        {PARKING: table(PARKING, "prk_cd", *((at(1), key) for key in keys))}
    )
    assert collect_row_counts(variants_df.drop("table_name")) == to_multiset(
        ("café", 3, 4, "Café ")
    )
