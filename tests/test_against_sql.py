"""Compare every job that has an exact result with its DuckDB reference SQL, on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from areapulse.plans import (
    areas,
    areas_sql,
    bronze_audits,
    bronze_audits_sql,
    dedup,
    dedup_sql,
    events,
    events_sql,
    facilities,
    facilities_sql,
    feed_health,
    feed_health_sql,
    ingest,
    ingest_sql,
    maintenance,
    maintenance_sql,
    operations,
    operations_sql,
    payload_audits,
    payload_audits_sql,
    population,
    population_sql,
    refresh,
    refresh_sql,
    reload,
    reload_sql,
    runs,
    runs_sql,
    silver,
    silver_sql,
    traffic,
    traffic_sql,
    weather,
    weather_sql,
)
from areapulse.streaming import (
    crowds,
    crowds_sql,
    first_rows,
    first_rows_sql,
    landing,
    landing_sql,
)
from tests.odd_tables import write_input_tables
from tests.support import assert_matches_sql

CASES = [
    (refresh.run_hourly_refresh, refresh_sql.MODELS_AFTER_LOAD),
    (refresh.run_load_and_dedup_batches, refresh_sql.REFRESH_ROW_COUNTS),
    (
        reload.run_reload_quarantined_documents,
        reload_sql.COUNTS_BEFORE_AND_AFTER_RELOAD,
    ),
    (
        maintenance.run_expire_bronze_hours,
        maintenance_sql.ROW_COUNTS_BEFORE_AND_AFTER_EXPIRY,
    ),
    (runs.run_land_batches, runs_sql.RUN_LOG),
    (weather.run_air_quality_exposure, weather_sql.AIR_QUALITY_EXPOSURE),
    (areas.run_visitor_payer_mix, areas_sql.VISITOR_PAYER_MIX),
    (facilities.run_subway_waits, facilities_sql.SUBWAY_WAITS),
    (ingest.run_extract_payloads, ingest_sql.DOCUMENT_STATUSES),
    (ingest.run_ingest_all_sections, ingest_sql.LOADED_ROW_COUNTS),
    (ingest.run_ingest_charger, ingest_sql.LOADED_CHARGERS),
    (ingest.run_ingest_event, ingest_sql.LOADED_EVENTS),
    (ingest.run_ingest_commerce, ingest_sql.LOADED_COMMERCE),
    (ingest.run_ingest_population, ingest_sql.LOADED_POPULATION),
    (ingest.run_ingest_parking, ingest_sql.LOADED_PARKING),
    (ingest.run_ingest_road, ingest_sql.LOADED_ROADS),
    (ingest.run_ingest_bike, ingest_sql.LOADED_BIKES),
    (ingest.run_ingest_subway, ingest_sql.LOADED_SUBWAY),
    (ingest.run_ingest_weather, ingest_sql.LOADED_WEATHER),
    (ingest.run_append_with_new_columns, ingest_sql.WIDENED_PARKING_COLUMNS),
    (dedup.run_dedup_all_bronze, dedup_sql.ROW_COUNTS_BEFORE_AND_AFTER),
    (dedup.run_dedup_charger, dedup_sql.FIRST_CHARGER_ROWS),
    (dedup.run_dedup_event, dedup_sql.FIRST_EVENT_ROWS),
    (dedup.run_dedup_commerce, dedup_sql.FIRST_COMMERCE_ROWS),
    (dedup.run_dedup_population, dedup_sql.FIRST_POPULATION_ROWS),
    (dedup.run_dedup_parking, dedup_sql.FIRST_PARKING_ROWS),
    (dedup.run_dedup_road, dedup_sql.FIRST_ROAD_ROWS),
    (dedup.run_dedup_bike, dedup_sql.FIRST_BIKE_ROWS),
    (dedup.run_dedup_subway, dedup_sql.FIRST_SUBWAY_ROWS),
    (dedup.run_dedup_weather, dedup_sql.FIRST_WEATHER_ROWS),
    (dedup.run_dedup_keep_late_columns, dedup_sql.FIRST_BIKE_ROWS_WITH_LATE_COLUMNS),
    (dedup.run_merge_touched_hours, dedup_sql.MERGED_BIKE_HOURS),
    (silver.run_silver_full_refresh, silver_sql.MODELS_OF_DEDUPLICATED_HISTORY),
    (silver.run_silver_charger_traffic, silver_sql.CHARGER_TRAFFIC),
    (silver.run_silver_event_population, silver_sql.EVENT_POPULATION),
    (silver.run_silver_traffic_population, silver_sql.TRAFFIC_POPULATION),
    (silver.run_silver_weather_event, silver_sql.WEATHER_EVENT),
    (silver.run_silver_charger_traffic_per_area, silver_sql.CHARGER_TRAFFIC_PER_AREA),
    (silver.run_silver_event_population_per_area, silver_sql.EVENT_POPULATION_PER_AREA),
    (
        silver.run_silver_traffic_population_per_area,
        silver_sql.TRAFFIC_POPULATION_PER_AREA,
    ),
    (silver.run_silver_weather_event_per_area, silver_sql.WEATHER_EVENT_PER_AREA),
    (operations.run_rejection_summary, operations_sql.REJECTIONS),
    (operations.run_hourly_completeness, operations_sql.HOURLY_COMPLETENESS),
    (operations.run_silver_dropouts, operations_sql.AREAS_MISSING_FROM_SILVER),
    (payload_audits.run_section_shape_audit, payload_audits_sql.SECTION_SHAPES),
    (payload_audits.run_payload_field_discovery, payload_audits_sql.DISCOVERED_FIELDS),
    (
        bronze_audits.run_documented_columns_check,
        bronze_audits_sql.DOCUMENTED_COLUMN_STATUSES,
    ),
    (bronze_audits.run_bronze_column_profile, bronze_audits_sql.COLUMN_PROFILE),
    (bronze_audits.run_dedup_conflict_report, bronze_audits_sql.DEDUP_CONFLICTS),
    (bronze_audits.run_key_spelling_variants, bronze_audits_sql.KEY_SPELLING_VARIANTS),
    (feed_health.run_feed_gaps, feed_health_sql.POPULATION_GAPS),
    (feed_health.run_feed_freshness, feed_health_sql.READING_LAGS),
    (feed_health.run_population_validation, feed_health_sql.VALIDATED_POPULATION),
    (areas.run_area_hour_snapshot, areas_sql.AREA_HOUR_SNAPSHOT),
    (areas.run_commerce_by_industry, areas_sql.COMMERCE_BY_INDUSTRY),
    (areas.run_area_facility_counts, areas_sql.FACILITY_COUNTS),
    (areas.run_area_overlap_groups, areas_sql.OVERLAP_GROUPS),
    (population.run_congestion_episodes, population_sql.CONGESTION_EPISODES),
    (population.run_top_crowded_areas, population_sql.TOP_CROWDED_AREAS),
    (population.run_population_hour_profile, population_sql.HOUR_PROFILE),
    (population.run_population_surges, population_sql.SURGES),
    (population.run_population_forecast_accuracy, population_sql.FORECAST_ACCURACY),
    (weather.run_weather_forecast_accuracy, weather_sql.FORECAST_ACCURACY),
    (weather.run_weather_warning_log, weather_sql.WARNING_LOG),
    (traffic.run_road_link_speeds, traffic_sql.LINK_SPEEDS),
    (traffic.run_area_travel_times, traffic_sql.AREA_TRAVEL_TIMES),
    (traffic.run_traffic_population_history, traffic_sql.TRAFFIC_POPULATION_HISTORY),
    (traffic.run_rain_speed_effect, traffic_sql.RAIN_SPEED_EFFECT),
    (traffic.run_crowd_speed_correlation, traffic_sql.CROWD_SPEED_CORRELATION),
    (facilities.run_latest_row_per_lot, facilities_sql.LATEST_ROW_PER_LOT),
    (facilities.run_parking_fee_versions, facilities_sql.PARKING_FEE_VERSIONS),
    (facilities.run_parking_occupancy, facilities_sql.PARKING_OCCUPANCY),
    (facilities.run_bike_dock_flows, facilities_sql.BIKE_DOCK_FLOWS),
    (facilities.run_charger_availability, facilities_sql.CHARGER_AVAILABILITY),
    (facilities.run_subway_lift_outages, facilities_sql.SUBWAY_LIFT_OUTAGES),
    (events.run_event_catalog, events_sql.EVENT_CATALOG),
    (events.run_event_crowd_lift, events_sql.EVENT_CROWD_LIFT),
    (events.run_parking_near_events, events_sql.PARKING_NEAR_EVENTS),
    (landing.run_stream_ingest, landing_sql.LOADED_ROWS_PER_BATCH),
    (landing.run_stream_silver_refresh, landing_sql.EVENT_POPULATION_OF_LOADED_ROWS),
    (landing.run_stream_fetch_health, landing_sql.FETCH_HEALTH),
    (first_rows.run_stream_dedup_closed_hours, first_rows_sql.CLOSED_BIKE_HOURS),
    (first_rows.run_stream_dedup_upsert, first_rows_sql.UPSERTED_PARKING_ROWS),
    (crowds.run_stream_latest_area_state, crowds_sql.LATEST_AREA_STATE),
    (crowds.run_stream_congestion_alerts, crowds_sql.CONGESTION_ALERTS),
    (crowds.run_stream_traffic_population_pairs, crowds_sql.TRAFFIC_POPULATION_PAIRS),
]


@pytest.fixture(scope="module")
def comparisons(spark, sample_dir, tmp_path_factory, request):
    """Yield a future per selected test. Comparisons run concurrently because a single one leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "odd_rows": str(tmp_path_factory.mktemp("odd"))}
    write_input_tables(
        data_dirs["odd_rows"],
        request.config.getoption("--odd-rows"),
        request.config.getoption("--odd-seed"),
    )

    def compare(job, sql, data):
        assert_matches_sql(job(spark, data_dirs[data]), sql, data_dirs[data])

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        test: pool.submit(compare, **test.callspec.params) for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd_rows"])
@pytest.mark.parametrize(("job", "sql"), CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(comparisons, request, job, sql, data):
    comparisons[request.node].result()
