"""DuckDB SQL reference queries for the ``feed_health`` reports."""

from areapulse.feeds import POPULATION
from areapulse.plans.feed_health import READING_TIME_COLUMNS
from areapulse.plans.sql_fragments import (
    CONGESTION_RANK,
    dated,
    number,
    reading_time,
    stamp,
    union_all,
)

POPULATION_GAPS = f"""
    WITH present AS (
        SELECT DISTINCT area_cd, snap_hour FROM {dated(POPULATION)} WHERE area_cd IN (SELECT area_id FROM area_list)),
    expected AS (
        SELECT area_id AS area_cd, unnest(generate_series(
            coalesce((SELECT min(snap_hour) FROM present WHERE area_cd = area_id),
                     (SELECT min(snap_hour) FROM present)),
            (SELECT max(snap_hour) FROM present), INTERVAL 1 HOUR)) AS snap_hour
        FROM area_list),
    missing AS (
        SELECT *, snap_hour - to_hours(row_number() OVER (PARTITION BY area_cd ORDER BY snap_hour)) AS gap
        FROM expected ANTI JOIN present USING (area_cd, snap_hour))
    SELECT area_cd, min(snap_hour) AS gap_start, max(snap_hour) AS gap_end, count(*) AS hours_missing,
           max(snap_hour) = (SELECT max(snap_hour) FROM present) AS is_open
    FROM missing GROUP BY area_cd, gap"""

_READINGS = union_all(
    f"""SELECT DISTINCT '{feed.table}' AS table_name, area_cd, create_at, {column} AS taken_at
        FROM {dated(feed)} WHERE area_cd IS NOT NULL"""
    for feed, column in READING_TIME_COLUMNS.items()
)

READING_LAGS = f"""
    SELECT table_name, area_cd, count(*) AS readings, count(*) - count(lag) AS undated,
           count(*) FILTER (lag > 3600) AS stale, avg(lag) AS mean_lag, max(lag) AS max_lag
    FROM (SELECT *, date_diff('second', {reading_time("taken_at")}, {stamp()}) AS lag FROM {_READINGS}) GROUP BY ALL"""

VALIDATED_POPULATION = f"""
    SELECT area_cd, create_at, {CONGESTION_RANK} AS congest_rank,
           {number("area_ppltn_min")} AS people_min, {number("area_ppltn_max")} AS people_max,
           CASE WHEN area_cd IS NULL THEN 'no_area'
                WHEN area_cd NOT IN (SELECT area_id FROM area_list) THEN 'unlisted'
                WHEN {stamp()} IS NULL THEN 'bad_stamp'
                WHEN congest_rank IS NULL THEN 'bad_level'
                WHEN coalesce(people_min, -1) < 0 OR coalesce(people_max, -1) < 0 THEN 'bad_count'
                WHEN people_min > people_max THEN 'min_above_max'
                ELSE 'ok' END AS status
    FROM bronze_live_ppltn_stts"""
