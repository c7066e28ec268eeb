"""DuckDB SQL equivalents of the reports in ``events``."""

from areapulse.feeds import EVENT, PARKING, Feed
from areapulse.plans.population_sql import HOURLY_HEAD_COUNTS
from areapulse.plans.sql_fragments import (
    dated,
    known,
    newest_batch,
    number,
    period_date,
)

EVENT_CATALOG = f"""
    SELECT *, {period_date(1)} AS start_date, {period_date(2)} AS end_date
    FROM (SELECT event_nm, event_place, min(create_at) AS first_seen, max(create_at) AS last_seen,
                 count(DISTINCT snap_hour) AS hours_listed, count(DISTINCT area_cd) AS areas,
                 last(event_period ORDER BY create_at, event_period) FILTER (event_period IS NOT NULL) AS event_period
          FROM {dated(EVENT)} WHERE event_nm IS NOT NULL GROUP BY ALL)"""

EVENT_CROWD_LIFT = f"""
    WITH periods AS (
        SELECT DISTINCT area_cd, {period_date(1)} AS start_date, {period_date(2)} AS end_date FROM bronze_event_stts),
    marked AS (
        SELECT *, EXISTS (FROM periods WHERE periods.area_cd = crowd.area_cd
                                         AND snap_hour::DATE BETWEEN start_date AND end_date) AS has_event
        FROM {HOURLY_HEAD_COUNTS} crowd)
    SELECT area_cd, count(*) FILTER (has_event) AS event_hours, count(*) FILTER (NOT has_event) AS other_hours,
           avg(people) FILTER (has_event) AS event_mean, avg(people) FILTER (NOT has_event) AS other_mean,
           event_mean / other_mean AS lift
    FROM marked GROUP BY area_cd"""


def _latest_coordinates(feed: Feed, longitude: str, latitude: str) -> str:
    return f"""(
        SELECT {", ".join(feed.key)}, {number(longitude)} AS x, {number(latitude)} AS y
        FROM {newest_batch(feed.table)}
        WHERE {known(feed.key[0])} AND x <> 0 AND y <> 0 AND abs(x) <= 180 AND abs(y) <= 90)"""


PARKING_NEAR_EVENTS = f"""
    WITH distances AS (
        SELECT event_nm, event_place, prk_cd,
               min(2 * 6371000 * asin(least(1, sqrt(
                   pow(sin(radians(lot.y - venue.y) / 2), 2)
                   + cos(radians(venue.y)) * cos(radians(lot.y))
                     * pow(sin(radians(lot.x - venue.x) / 2), 2))))) AS metres
        FROM {_latest_coordinates(EVENT, "event_x", "event_y")} venue
        JOIN {_latest_coordinates(PARKING, "lng", "lat")} lot ON lot.y BETWEEN venue.y - 0.01 AND venue.y + 0.01
        GROUP BY ALL)
    SELECT event_nm, event_place,
           row_number() OVER (PARTITION BY event_nm, event_place ORDER BY metres, prk_cd)::INT AS rank_no,
           prk_cd, metres
    FROM distances WHERE metres <= 500 QUALIFY rank_no <= 3"""
