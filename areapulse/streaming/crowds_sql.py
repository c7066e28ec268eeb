"""DuckDB SQL equivalents of the final output of the ``crowds`` streams."""

from areapulse.feeds import POPULATION, ROAD, ROAD_SPEED_COLUMN
from areapulse.plans.sql_fragments import CONGESTION_RANK, dated, row_order

LATEST_AREA_STATE = f"""
    SELECT area_cd, create_at, {CONGESTION_RANK} AS congest_rank, area_ppltn_min, area_ppltn_max, ppltn_time
    FROM {dated(POPULATION)} WHERE area_cd IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY area_cd ORDER BY create_at DESC, {row_order(POPULATION.columns)}) = 1"""

CONGESTION_ALERTS = f"""
    WITH packed AS (
        SELECT area_cd, snap_hour, min(create_at) AS alert_at
        FROM {dated(POPULATION)} WHERE area_cd IS NOT NULL AND area_congest_lvl = '붐빔' GROUP BY ALL)
    SELECT area_cd, snap_hour - INTERVAL 2 HOUR AS since_hour, alert_at FROM packed
    WINDOW in_order AS (PARTITION BY area_cd ORDER BY snap_hour)
    QUALIFY lag(snap_hour, 2) OVER in_order = since_hour
        AND lag(snap_hour, 3) OVER in_order IS DISTINCT FROM since_hour - INTERVAL 1 HOUR"""

TRAFFIC_POPULATION_PAIRS = f"""
    SELECT DISTINCT area_cd, create_at, {ROAD_SPEED_COLUMN} AS road_traffic_spd, {CONGESTION_RANK} AS congest_rank,
                    area_ppltn_min, area_ppltn_max
    FROM {dated(ROAD)} JOIN {POPULATION.table} USING (area_cd, create_at)"""
