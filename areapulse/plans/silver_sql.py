"""DuckDB SQL equivalents of the ``silver`` jobs."""

from collections.abc import Callable

from areapulse.feeds import (
    CHARGER,
    EVENT,
    POPULATION,
    ROAD,
    ROAD_SPEED_COLUMN,
    ROAD_TIME_COLUMN,
    WEATHER,
    Feed,
)
from areapulse.plans.sql_fragments import (
    CONGESTION_RANK,
    dated,
    first_per_hour,
    newest_batch,
    union_all,
)

_MODELS = {
    "silver_charger_traffic": (
        CHARGER,
        ROAD,
        f"stat_id AS charger_id, stat_usetime AS use_time, {ROAD_SPEED_COLUMN} AS road_speed, {ROAD_TIME_COLUMN} AS traffic_time",
    ),
    "silver_event_population": (
        EVENT,
        POPULATION,
        "event_nm, event_period, event_place, area_congest_lvl, area_ppltn_min, area_ppltn_max",
    ),
    "silver_traffic_population": (
        ROAD,
        POPULATION,
        f"""{ROAD_SPEED_COLUMN} AS road_traffic_spd, {ROAD_TIME_COLUMN} AS road_traffic_time, {CONGESTION_RANK} AS area_congest_lvl,
            area_ppltn_min, area_ppltn_max, 'KR-11' AS country_code""",
    ),
    "silver_weather_event": (WEATHER, EVENT, "temp, wind_spd, event_nm AS event_count"),
}


def model_rows(
    name: str, source_sql: Callable[[Feed], str] = lambda feed: feed.table
) -> str:
    left, right, columns = _MODELS[name]
    return f"""
        SELECT DISTINCT area_cd, {columns}
        FROM {newest_batch(source_sql(left))} LEFT JOIN {newest_batch(source_sql(right))} USING (area_cd)"""


def all_model_rows(source_sql: Callable[[Feed], str]) -> str:
    union_sql = union_all(
        f"SELECT '{name}' AS model, COLUMNS(*)::VARCHAR FROM ({model_rows(name, source_sql)})"
        for name in _MODELS
    )
    return f"""
        SELECT model, area_cd, charger_id, use_time, road_speed, traffic_time, event_nm, event_period, event_place,
               road_traffic_spd, road_traffic_time, area_congest_lvl, area_ppltn_min, area_ppltn_max, country_code,
               temp, wind_spd, event_count
        FROM {union_sql}"""


def _latest_per_area(feed: Feed) -> str:
    return f"""(
        FROM {dated(feed)} WHERE area_cd IS NOT NULL
        QUALIFY rank() OVER (PARTITION BY area_cd ORDER BY create_at DESC) = 1)"""


def _per_area_rows(
    name: str, left_timestamp_alias: str, right_timestamp_alias: str
) -> str:
    left, right, columns = _MODELS[name]
    return f"""
        SELECT DISTINCT area_cd, {columns}, l.create_at AS {left_timestamp_alias}, r.create_at AS {right_timestamp_alias}
        FROM {_latest_per_area(left)} l LEFT JOIN {_latest_per_area(right)} r USING (area_cd)"""


CHARGER_TRAFFIC = model_rows("silver_charger_traffic")
EVENT_POPULATION = model_rows("silver_event_population")
TRAFFIC_POPULATION = model_rows("silver_traffic_population")
WEATHER_EVENT = model_rows("silver_weather_event")
MODELS_OF_DEDUPLICATED_HISTORY = all_model_rows(first_per_hour)

CHARGER_TRAFFIC_PER_AREA = _per_area_rows(
    "silver_charger_traffic", "charger_at", "road_at"
)
EVENT_POPULATION_PER_AREA = _per_area_rows(
    "silver_event_population", "event_at", "population_at"
)
TRAFFIC_POPULATION_PER_AREA = f"""
    SELECT * EXCLUDE (country_code), country_code
    FROM ({_per_area_rows("silver_traffic_population", "road_at", "population_at")})"""
WEATHER_EVENT_PER_AREA = _per_area_rows(
    "silver_weather_event", "weather_at", "event_at"
)
