"""End-to-end query tests on small synthetic datasets with hand-calculated expected rows."""

import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from areapulse.cli import discover_queries
from areapulse.feeds import (
    CHARGER,
    COMMERCE,
    EVENT,
    FEEDS,
    PARKING,
    POPULATION,
    ROAD,
    SUBWAY,
    WEATHER,
)
from tests.support import (
    at,
    to_multiset,
    make_response_body,
    append_table_file,
    make_payload_table,
    collect_row_counts,
    make_string_table,
)

DAY = date(2025, 1, 1)
SPEED = "avg_road_data_road_traffic_spd"
TIME = "avg_road_data_road_traffic_time"


@pytest.fixture
def run(spark, inbox):
    """Return a function that writes the input tables and runs a query by name.

    Each table spec is (feed, space-separated column names, *rows), and each row is
    (create_at, area_cd, *column values).
    """

    def run_query(query_name, *table_specs, fetches=()):
        append_table_file(
            inbox,
            "area_list",
            make_string_table(
                ["area_id", "area_name"], [{"area_id": "A", "area_name": "Arch"}]
            ),
        )
        append_table_file(inbox, "area_payloads", make_payload_table(fetches))
        rows_by_feed = {
            feed: [
                dict(zip(["create_at", "area_cd", *columns.split()], row, strict=True))
                for row in rows
            ]
            for feed, columns, *rows in table_specs
        }
        for feed in FEEDS:
            append_table_file(
                inbox,
                feed.table,
                make_string_table(feed.columns, rows_by_feed.get(feed, [])),
            )
        return discover_queries()[query_name](spark, inbox)

    return run_query


def hour(hour_of_day, day=1):
    return datetime(2025, 1, day, hour_of_day)


def entries(field_names, *rows):
    return json.dumps(
        [dict(zip(field_names.split(), row, strict=True)) for row in rows]
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.table)
def test_declared_columns_match_initial_sample_schema(sample_dir, feed):
    column_names = pq.read_schema(f"{sample_dir}/{feed.table}.parquet").names
    assert [
        name for name in column_names if name not in ("ev_spot_cnt", "sbike_ebike_cnt")
    ] == list(feed.columns)


def test_joins_latest_events_and_population_per_area(run):
    events = (
        EVENT,
        "event_nm",
        (at(8), "A", "over"),
        (at(9), "A", "fair"),
        ("soon", "A", "undated"),
        (at(7), "B", None),
    )
    population = (
        POPULATION,
        "area_congest_lvl",
        (at(5), "A", "여유"),
        (at(6), "A", "붐빔"),
        (at(6), "A", "붐빔"),
        (at(9), None, "x"),
    )
    assert collect_row_counts(
        run("silver_event_population_per_area", events, population)
    ) == to_multiset(
        ("A", "fair", None, None, "붐빔", None, None, at(9), at(6)),
        ("B", *[None] * 6, at(7), None),
    )


def test_joins_latest_traffic_and_population_per_area(run):
    roads = (
        ROAD,
        SPEED,
        (at(9), "A", "20"),
        (at(9), "A", "30"),
        (at(8), "A", "10"),
        (at(3), "B", "5"),
    )
    population = (
        POPULATION,
        "area_congest_lvl",
        (at(10), "A", "보통"),
        (at(2), "B", "odd"),
        (at(2), "B", None),
        (at(9), "C", "보통"),
    )
    assert collect_row_counts(
        run("silver_traffic_population_per_area", roads, population)
    ) == to_multiset(
        *(
            ("A", speed, None, 2, None, None, at(9), at(10), "KR-11")
            for speed in ("20", "30")
        ),
        ("B", "5", None, None, None, None, at(3), at(2), "KR-11"),
    )


def test_joins_latest_weather_and_events_per_area(run):
    weather = (
        WEATHER,
        "temp",
        (at(9), "A", "3"),
        (at(9, 30), "A", "4"),
        (at(1), "B", "-2"),
    )
    events = (
        EVENT,
        "event_nm event_place",
        (at(8), "A", "fair", "x"),
        (at(8), "A", "fair", "y"),
        (at(8), "A", "race", "x"),
    )
    assert collect_row_counts(
        run("silver_weather_event_per_area", weather, events)
    ) == to_multiset(
        *(("A", "4", None, name, at(9, 30), at(8)) for name in ("fair", "race")),
        ("B", "-2", None, None, at(1), None),
    )


def test_snapshot_does_not_fill_nulls_from_dropped_rows(run):
    population = (
        POPULATION,
        "area_congest_lvl area_ppltn_max",
        (at(9), "A", None, "5"),
        (at(9), "A", "붐빔", "7"),
    )
    weather = (
        WEATHER,
        "temp",
        (at(9, 59), "A", "-3.5"),
        (at(10), "B", "1,200"),
        ("soon", "B", "1"),
        (at(10), None, "1"),
    )
    assert collect_row_counts(
        run("area_hour_snapshot", population, weather)
    ) == to_multiset(
        ("A", hour(9), "Arch", None, 5.0, None, -3.5, None, 2),
        ("B", hour(10), *[None] * 6, 1),
    )


def test_industry_shares_include_duplicate_entries_and_are_null_without_payments(run):
    field_names = "RSB_LRG_CTGR RSB_MID_CTGR RSB_PAYMENT_CNT RSB_AMT_MIN RSB_AMT_MAX"
    payments_json = entries(
        field_names,
        *[("food", "cafe", "3", "10", "-")] * 2,
        (None, None, "2", None, "9"),
        ("x", "y", "-1", "1", "1"),
    )
    zero_payments_json = entries(field_names, ("food", "cafe", "0", "0", "0"))
    assert collect_row_counts(
        run(
            "commerce_by_industry",
            (
                COMMERCE,
                "cmrcl_rsb",
                (at(9), "A", payments_json),
                (at(9, 1), "A", payments_json),
                (at(9), "B", zero_payments_json),
            ),
        )
    ) == to_multiset(
        ("A", DAY, "food", "cafe", 6.0, 20.0, None, 0.75),
        ("A", DAY, None, None, 2.0, None, 9.0, 0.25),
        ("B", DAY, "food", "cafe", 0.0, 0.0, 0.0, None),
    )


def test_reading_is_stale_only_when_lag_exceeds_one_hour(run):
    reading_times = [
        "2025-01-01 09:00",
        "2025-01-01 09:00",
        "2025-01-01 08:59",
        "2025-01-01 10:01",
        None,
        "2025-01-01 09:00:00",
    ]
    roads = (
        ROAD,
        TIME,
        *((at(10), "A", time) for time in reading_times),
        (at(10), "B", None),
        ("soon", "C", reading_times[0]),
    )
    assert collect_row_counts(run("feed_freshness", roads)) == to_multiset(
        (ROAD.table, "A", 5, 2, 1, 2400.0, 3660), (ROAD.table, "B", 1, 1, 0, None, None)
    )


def test_population_validation_reports_first_failed_rule(run):
    cases = [
        (("soon", None, "x", "-", "1"), (None, None, 1.0, "no_area")),
        (("soon", "a", "여유", "1", "2"), (1, 1.0, 2.0, "unlisted")),
        (("soon", "A", "x", "1", "2"), (None, 1.0, 2.0, "bad_stamp")),
        ((at(1), "A", "약간붐빔", "-1", "2"), (None, -1.0, 2.0, "bad_level")),
        ((at(1), "A", "보통", "3", "-2"), (2, 3.0, -2.0, "bad_count")),
        ((at(1), "A", "약간 붐빔", "10", "9"), (3, 10.0, 9.0, "min_above_max")),
        *[((at(1), "A", "붐빔", "0", "0"), (4, 0.0, 0.0, "ok"))] * 2,
    ]
    population = (
        POPULATION,
        "area_congest_lvl area_ppltn_min area_ppltn_max",
        *(row for row, _ in cases),
    )
    assert collect_row_counts(run("population_validation", population)) == to_multiset(
        *((row[1], row[0], *expected) for row, expected in cases)
    )


def test_documented_column_names_require_exact_match(run):
    result_df = run(
        "documented_columns_check",
        (ROAD, SPEED, (at(1), None, ""), (at(1), None, None)),
    )
    row_counts = collect_row_counts(
        result_df.filter(result_df.table_name == ROAD.table).drop("table_name")
    )
    assert len(row_counts) == 9
    assert row_counts >= to_multiset(
        ("area_cd", "ok", 2),
        ("avg_road_traffic_spd", "missing", None),
        (SPEED, "undocumented", 1),
    )


def test_column_profile_measures_byte_length_and_is_case_sensitive(run):
    names = [None, "", "-", "None", "none", "nan", "nan", "x" * 65_535, "길" * 21_846]
    profile_df = run(
        "bronze_column_profile",
        (PARKING, "prk_nm", *((at(1), "A", name) for name in names)),
    )
    assert collect_row_counts(
        profile_df.filter("column_name IN ('prk_nm', 'lat', 'temp')").drop("table_name")
    ) == to_multiset(
        ("prk_nm", 9, 1, 5, 7, 65_538, 1),
        ("lat", 9, 9, 0, 0, None, 0),
        ("temp", 0, 0, 0, 0, None, 0),
    )


def test_top_ten_areas_break_ties_by_area_code_and_report_earliest_peak(run):
    rows = [
        (at(8), "A", "9"),
        (at(9), "A", "10"),
        (at(11), "A", "10"),
        (at(9), "Z", "0"),
        (at(9, 5), "Z", "99"),
    ]
    population = (
        POPULATION,
        "area_ppltn_max",
        *rows,
        *((at(7), area, "10") for area in "aKJIHGFEDCB"),
    )
    assert collect_row_counts(run("top_crowded_areas", population)) == to_multiset(
        (DAY, 1, "A", "Arch", 10.0, hour(9)),
        *(
            (DAY, rank, area, None, 10.0, hour(7))
            for rank, area in enumerate("BCDEFGHIJ", start=2)
        ),
    )


def test_hour_profile_includes_subtotals_and_starts_weekend_at_midnight(run):
    rows = (
        (at(23, day=3), "A", "붐빔", "10"),
        (at(0, day=4), "A", None, "30"),
        (at(1, day=4), "A", "붐빔", "0"),
    )
    assert collect_row_counts(
        run(
            "population_hour_profile",
            (POPULATION, "area_congest_lvl area_ppltn_max", *rows),
        )
    ) == to_multiset(
        *(
            ("A", "weekday", hour_of_day, 1, 10.0, 10.0, 1.0)
            for hour_of_day in (23, None)
        ),
        *(
            ("A", "weekend", hour_of_day, 1, 30.0, 30.0, 0.0)
            for hour_of_day in (0, None)
        ),
        *((area, None, None, 2, 20.0, 30.0, 0.5) for area in ("A", None)),
    )


def test_population_forecast_accuracy_requires_later_positive_reading(run):
    forecasts = [
        ("09:30", "보통", "1"),
        ("10:59", "보통", "14"),
        ("10:00", None, "8"),
        ("10:00", "보통", "0"),
        ("11:00", None, "7"),
    ]
    forecasts_json = entries(
        "FCST_TIME FCST_CONGEST_LVL FCST_PPLTN_MAX",
        *((f"2025-01-01 {time}", *rest) for time, *rest in forecasts),
    )
    rows = (
        (at(9, 50), "A", "보통", "5", forecasts_json),
        (at(10), "A", "보통", "10", None),
        (at(11), "A", None, "7", None),
    )
    assert collect_row_counts(
        run(
            "population_forecast_accuracy",
            (POPULATION, "area_congest_lvl area_ppltn_max fcst_ppltn", *rows),
        )
    ) == to_multiset(("A", 1, 2, 3.0, 1), ("A", 2, 1, 0.0, 0))


def test_weather_forecast_accuracy_matches_snow_with_rain_and_treats_null_as_dry(run):
    forecasts = [
        ("10:00", "-1", "눈"),
        ("10:00", "x", None),
        ("11:00", "3", "비"),
        ("12:00", "3", "비"),
    ]
    forecasts_json = entries(
        "FCST_TIME TEMP PRECPT_TYPE",
        *((f"2025-01-01 {time}", *rest) for time, *rest in forecasts),
    )
    rows = (
        (at(9), "A", "0", None, forecasts_json),
        (at(10), "A", "2", "비", None),
        (at(11), "A", "-", None, None),
    )
    assert collect_row_counts(
        run(
            "weather_forecast_accuracy",
            (WEATHER, "temp precpt_type fcst24hours", *rows),
        )
    ) == to_multiset((1, 2, 3.0, 1, 1, 0), (2, 1, None, 0, 0, 1))


def test_weather_warning_is_inactive_once_missing_from_newer_row(run):
    warnings_json = entries(
        "WARN_VAL WARN_STRESS ANNOUNCE_TIME", ("cold", None, "x"), (None, "high", "x")
    )
    rows = (
        (at(9), "A", warnings_json),
        (at(9, 30), "A", warnings_json),
        (at(10), "A", None),
        (at(8), "B", warnings_json),
        ("soon", "B", None),
    )
    assert collect_row_counts(
        run("weather_warning_log", (WEATHER, "news_list", *rows))
    ) == to_multiset(
        ("A", "cold", None, "x", at(9), at(9, 30), 1, False),
        ("B", "cold", None, "x", at(8), at(8), 1, True),
    )


def test_pm25_rolling_mean_uses_24_hour_window_across_midnight(run):
    readings = (
        (at(5), "A", "나쁨", "90"),
        (at(6), "A", "보통", "30"),
        (at(7), "A", "나쁨", "-1"),
        (at(5, day=2), "A", "매우나쁨", "0"),
    )
    population = (
        POPULATION,
        "area_ppltn_max",
        (at(5), "A", "100"),
        (at(6), "A", "300"),
        (at(5, day=2), "A", "0"),
    )
    assert collect_row_counts(
        run("air_quality_exposure", (WEATHER, "pm25_index pm25", *readings), population)
    ) == to_multiset(
        ("A", DAY, 2, 60.0, 45.0, 90.0, 1, 100.0),
        ("A", date(2025, 1, 2), 1, 0.0, None, 15.0, 1, 0.0),
    )


def test_deduplicates_shared_links_by_earliest_timestamp_then_lowest_speed(run):
    readings = [
        (at(9), "A", "50"),
        (at(9), None, "40"),
        (at(9, 5), "A", "1"),
        (at(10), "A", "0"),
        (at(10, 5), "A", "20"),
    ]
    rows = [
        (timestamp, area, entries("LINK_ID SPD", ("L", speed), (None, "9")))
        for timestamp, area, speed in readings
    ]
    assert collect_row_counts(
        run("road_link_speeds", (ROAD, "road_traffic_stts", *rows))
    ) == to_multiset(("L", 2, 30.0, 30.0, 40.0, 1))


def test_rain_speed_ratio_uses_dry_baseline_per_area(run):
    readings = [
        (1, "A", "없음", "30"),
        (2, "A", "없음", "50"),
        (3, "A", "비", "10"),
        (4, "A", "눈", "0"),
        (5, "A", "우박", "9"),
        (1, "B", "눈", "7"),
    ]
    roads = (
        ROAD,
        SPEED,
        *((at(hour_of_day), area, speed) for hour_of_day, area, _, speed in readings),
    )
    weather = (
        WEATHER,
        "precpt_type",
        *(
            (at(hour_of_day, 30), area, precip_type)
            for hour_of_day, area, precip_type, _ in readings
        ),
    )
    assert collect_row_counts(run("rain_speed_effect", roads, weather)) == to_multiset(
        ("A", "없음", 2, 40.0, 1.0),
        ("A", "비", 1, 10.0, 0.25),
        ("B", "눈", 1, 7.0, None),
    )


def test_latest_row_per_lot_breaks_timestamp_ties_by_smallest_row(run):
    rows = (
        (at(9), "A", "", "named"),
        (at(9), "A", "", None),
        (at(8), "A", "", "old"),
        (at(10, 1), "A", "P", "x"),
    )
    lots = (
        PARKING,
        "prk_cd prk_nm",
        *rows,
        (at(23), None, "P", "x"),
        (at(23), "A", None, "x"),
        ("soon", "A", "P", "x"),
    )
    assert collect_row_counts(run("latest_row_per_lot", lots)) == to_multiset(
        ("", "A", at(9), None, None, None, None, 3660),
        ("P", "A", at(10, 1), "x", None, None, None, 0),
    )


def test_parking_occupancy_includes_only_lots_with_realtime_data(run):
    rows = [
        ("A", "full", "Y", "10", "10"),
        ("B", "full", "Y", "10", "0"),
        ("A", "over", "Y", "10", "20"),
        ("A", "unknown", "Y", "0", "5"),
    ]
    rows += [("A", "None", "Y", "10", "1"), (None, "static", "N", "10", "1")]
    lots = (
        PARKING,
        "prk_cd cur_prk_yn cpcty cur_prk_cnt",
        *((at(9), *row) for row in rows),
    )
    assert collect_row_counts(run("parking_occupancy", lots)) == to_multiset(
        ("A", hour(9), 3, 2, 2, 20.0, 30.0, 1.5),
        (None, hour(9), 1, 0, 0, None, None, None),
    )


def test_charger_utilisation_excludes_out_of_service_connectors(run):
    details_json = entries(
        "CHARGER_TYPE CHARGER_STAT",
        *[("DC", "충전중")] * 3,
        ("DC", "사용가능"),
        ("DC", "점검중"),
        (None, None),
    )
    stations = (
        CHARGER,
        "stat_id charger_details",
        (at(9), "B", "S", details_json),
        (at(9), "A", "S", details_json),
        (at(9), "A", "", details_json),
    )
    assert collect_row_counts(run("charger_availability", stations)) == to_multiset(
        ("A", hour(9), "DC", 5, 1, 3, 0.75), ("A", hour(9), None, 1, 0, 0, None)
    )


def test_subway_headway_and_wait_come_from_same_batch(run):
    batches = [
        (at(0), ["-1"]),
        (at(0, 5), ["0", "0", "90", "300"]),
        (at(1), ["10"]),
        (at(1, 5), ["5", "20"]),
    ]
    batches += [
        (at(hour_of_day), [str(10 * hour_of_day)]) for hour_of_day in range(2, 10)
    ]
    rows = [
        (timestamp, None, "S", entries("SUB_ARV_SEC", *zip(arrival_seconds)))
        for timestamp, arrival_seconds in batches
    ]
    assert collect_row_counts(
        run("subway_waits", (SUBWAY, "sub_stn_nm sub_detail", *rows))
    ) == to_multiset(("S", None, None, 10, 45.0, 80.0, 90.0))


def test_visitor_payer_mix_weights_shares_and_merges_outer_age_buckets(run):
    visitors = (at(9), "A", "100", "40", "0", "5", "15", "30"), (
        at(10),
        "A",
        "300",
        "60",
        "0",
        "101",
        "15",
        "30",
    )
    payers = (at(9), "A", "1", "11", "100", "10", "9"), (
        at(10),
        "A",
        "1",
        "33",
        "100",
        "10",
        "9",
    )
    population = (
        POPULATION,
        "area_ppltn_max male_ppltn_rate female_ppltn_rate ppltn_rate_0 ppltn_rate_10 ppltn_rate_60",
        *visitors,
    )
    commerce = (
        COMMERCE,
        "area_sh_payment_cnt cmrcl_male_rate cmrcl_female_rate cmrcl_10_rate cmrcl_60_rate",
        *payers,
    )
    assert collect_row_counts(
        run("visitor_payer_mix", population, commerce)
    ) == to_multiset(
        ("A", "male", 2, 55.0, 22.0, 0.4),
        ("A", "female", 2, 0.0, 100.0, None),
        ("A", "age_10", 1, 20.0, 10.0, 0.5),
    )


def test_event_catalog_keeps_latest_non_null_period(run):
    period = "2025-03-02~2025-03-01"
    invalid_period = "2025-02-30~2025-03-01"
    rows = (
        (at(8), "A", "fair", "z"),
        (at(9), "A", "fair", period),
        (at(9), "B", "fair", "1"),
        (at(9, 5), None, "fair", None),
    )
    events = (
        EVENT,
        "event_nm event_period",
        *rows,
        (at(9), "A", "race", invalid_period),
        (at(9), "A", None, period),
    )
    assert collect_row_counts(run("event_catalog", events)) == to_multiset(
        (
            "fair",
            None,
            at(8),
            at(9, 5),
            2,
            2,
            period,
            date(2025, 3, 2),
            date(2025, 3, 1),
        ),
        ("race", None, at(9), at(9), 1, 1, invalid_period, None, None),
    )


def test_sections_are_counted_by_shape(run):
    sections = [
        None,
        [],
        {},
        0,
        False,
        {"A": None},
        [{}, 1, {"A": 1}],
        ["x"],
        "0",
        True,
    ]
    fetches = [
        (1, "A", at(9), body)
        for body in (
            make_response_body(prk_stts=[{}]),
            "{",
            *(make_response_body(PRK_STTS=section) for section in sections),
        )
    ]
    shapes_df = run(
        "section_shape_audit", fetches=[*fetches, (1, "a", at(9), make_response_body())]
    )
    assert collect_row_counts(
        shapes_df.filter("section = 'PRK_STTS'"), "shape", "documents", "records"
    ) == to_multiset(
        ("missing", 1, 0),
        ("null", 1, 0),
        ("empty", 4, 0),
        ("object", 1, 1),
        ("array", 2, 2),
        ("scalar", 2, 0),
    )


def test_field_discovery_preserves_case_and_reports_first_fetch_time(run):
    earlier_body = make_response_body(SUB_STTS={"A": {"b": None}, "E": {}})
    later_body = make_response_body(SUB_STTS=[{"A": {"b": ""}}, {"a": [{"X": 1}]}])
    assert collect_row_counts(
        run(
            "payload_field_discovery",
            fetches=[(1, "A", at(9, 5), later_body), (1, "A", at(9), earlier_body)],
        )
    ) == to_multiset(
        ("SUB_STTS", "A.b", 2, 1, at(9)), ("SUB_STTS", "a", 1, 1, at(9, 5))
    )


def test_fetch_health_includes_unlisted_areas_and_invalid_timestamps(run):
    fetches = [
        (1, "other", at(9, 59), '{"CITYDATA":{}}'),
        (1, "A", at(9), None),
        (1, "A", at(9), " "),
        (1, "A", "soon", "길"),
    ]
    assert collect_row_counts(
        run("stream_fetch_health", fetches=fetches)
    ) == to_multiset((hour(9), 3, 1, 1, 1, 16), (None, 1, 0, 0, 1, 3))


def test_latest_area_state_keeps_smallest_row_at_latest_valid_timestamp(run):
    rows = (
        (at(9), "A", "붐빔", "2"),
        (at(9), "A", "붐빔", "10"),
        (at(8), "A", None, "0"),
        ("soon", "A", "여유", "0"),
        (at(9), None, None, "0"),
    )
    assert collect_row_counts(
        run(
            "stream_latest_area_state",
            (POPULATION, "area_congest_lvl area_ppltn_min", *rows),
        )
    ) == to_multiset(("A", at(9), 4, "10", None, None))


def test_stream_join_requires_equal_timestamps_and_deduplicates_pairs(run):
    roads = (
        ROAD,
        SPEED,
        (at(9), "A", "20"),
        (at(9), "A", "20"),
        (at(10), "A", "30"),
        ("soon", "A", "1"),
        (at(9), None, "1"),
    )
    population = (
        POPULATION,
        "area_congest_lvl",
        *((at(9), "A", level) for level in ("여유", "odd", None)),
        (at(10, 1), "A", "보통"),
        ("soon", "A", None),
    )
    assert collect_row_counts(
        run("stream_traffic_population_pairs", roads, population)
    ) == to_multiset(
        ("A", at(9), "20", 1, None, None), ("A", at(9), "20", None, None, None)
    )
