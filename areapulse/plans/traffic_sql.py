"""DuckDB SQL equivalents of the ``traffic`` reports."""

from areapulse.feeds import POPULATION, ROAD, ROAD_SPEED_COLUMN, WEATHER
from areapulse.plans.population_sql import HOURLY_HEAD_COUNTS
from areapulse.plans.sql_fragments import (
    CONGESTION_RANK,
    dated,
    entries,
    hourly_rows,
    member,
    newest_batch,
    positive_or_null,
)

HOURLY_SPEEDS = f"(SELECT area_cd, snap_hour, {positive_or_null(ROAD_SPEED_COLUMN)} AS speed FROM {hourly_rows(ROAD)} WHERE speed > 0)"

LINK_READINGS = f"""(
    SELECT snap_hour, create_at, {member("LINK_ID")} AS link_id, {positive_or_null(member("SPD"))} AS speed
    FROM {entries(dated(ROAD), "road_traffic_stts")} WHERE speed > 0)"""

LINK_SPEEDS = f"""
    WITH link_hours AS (
        SELECT link_id, snap_hour, first(speed ORDER BY create_at, speed) AS speed
        FROM {LINK_READINGS} WHERE link_id IS NOT NULL GROUP BY ALL)
    SELECT link_id, count(*) AS hours, avg(speed) AS mean_speed, median(speed) AS median_speed, top_speed,
           count(*) FILTER (speed <= top_speed / 2) AS slow_hours
    FROM link_hours JOIN (SELECT link_id, max(speed) AS top_speed FROM link_hours GROUP BY ALL) USING (link_id)
    GROUP BY ALL"""

AREA_TRAVEL_TIMES = f"""
    WITH RECURSIVE links AS (
        SELECT area_cd, {member("START_ND_CD")} AS tail, {member("END_ND_CD")} AS head,
               3.6::DOUBLE * {positive_or_null(member("DIST"))} / {positive_or_null(member("SPD"))} AS step
        FROM {entries(newest_batch(ROAD.table), "road_traffic_stts")}
        WHERE tail IS NOT NULL AND head IS NOT NULL AND step IS NOT NULL),
    junctions AS (SELECT DISTINCT area_cd, unnest([tail, head]) AS node FROM links),
    reached AS (
        SELECT area_cd AS from_area, node, 0::DOUBLE AS seconds FROM junctions
        UNION
        SELECT from_area, head, min(seconds + step) FROM reached JOIN links ON tail = node
        WHERE seconds + step <= 600 GROUP BY 1, 2)
    SELECT from_area, area_cd AS to_area, min(seconds) AS seconds
    FROM reached JOIN junctions USING (node) WHERE from_area <> area_cd GROUP BY ALL"""

TRAFFIC_POPULATION_HISTORY = f"""
    SELECT road.area_cd, road.create_at, {ROAD_SPEED_COLUMN} AS road_traffic_spd, crowd.create_at AS population_at,
           {CONGESTION_RANK} AS congest_rank, area_ppltn_min, area_ppltn_max
    FROM {hourly_rows(ROAD)} road
    ASOF LEFT JOIN {hourly_rows(POPULATION)} crowd ON road.area_cd = crowd.area_cd AND road.create_at >= crowd.create_at"""

RAIN_SPEED_EFFECT = f"""
    WITH means AS (
        SELECT area_cd, precpt_type, count(*) AS hours, avg(speed) AS mean_speed
        FROM {hourly_rows(WEATHER)} JOIN {HOURLY_SPEEDS} USING (area_cd, snap_hour)
        WHERE precpt_type IN ('없음', '비', '눈') GROUP BY ALL)
    SELECT means.*, means.mean_speed / dry.mean_speed AS relative_speed
    FROM means LEFT JOIN means dry ON dry.area_cd = means.area_cd AND dry.precpt_type = '없음'"""

CROWD_SPEED_CORRELATION = f"""
    SELECT area_cd, lag_hours, count(*) AS pairs,
           CASE WHEN count(DISTINCT people) > 1 AND count(DISTINCT speed) > 1
                THEN corr(people, speed) END AS correlation
    FROM (SELECT area_cd, people, lag_hours, snap_hour + to_hours(lag_hours) AS snap_hour
          FROM (SELECT *, unnest([0, 1, 2, 3]) AS lag_hours FROM {HOURLY_HEAD_COUNTS}))
    JOIN {HOURLY_SPEEDS} USING (area_cd, snap_hour)
    GROUP BY ALL HAVING count(*) >= 12"""
