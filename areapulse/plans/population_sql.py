"""DuckDB SQL equivalents of the reports in ``population``."""

from areapulse.feeds import POPULATION
from areapulse.plans.sql_fragments import (
    CONGESTION_RANK,
    entries,
    hourly_rows,
    member,
    positive_or_null,
    reading_time,
)

_CROWDS = f"""(
    SELECT area_cd, snap_hour, area_congest_lvl, {CONGESTION_RANK} AS congest_rank,
           {positive_or_null("area_ppltn_max")} AS people
    FROM {hourly_rows(POPULATION)})"""

HOURLY_HEAD_COUNTS = f"(FROM {_CROWDS} WHERE people IS NOT NULL)"

CONGESTION_EPISODES = f"""
    SELECT area_cd, min(snap_hour) AS start_hour, max(snap_hour) AS end_hour, count(*) AS hours,
           max(congest_rank) AS peak_rank, max(people) AS peak_people
    FROM (SELECT *, snap_hour - to_hours(row_number() OVER (PARTITION BY area_cd ORDER BY snap_hour)) AS episode
          FROM {_CROWDS} WHERE congest_rank >= 3)
    GROUP BY area_cd, episode"""

TOP_CROWDED_AREAS = f"""
    SELECT snap_date, row_number() OVER (PARTITION BY snap_date ORDER BY peak_people DESC, area_cd)::INT AS rank_no,
           area_cd, area_name, peak_people, peak_hour
    FROM (SELECT snap_hour::DATE AS snap_date, area_cd, max(people) AS peak_people,
                 first(snap_hour ORDER BY people DESC, snap_hour) AS peak_hour
          FROM {HOURLY_HEAD_COUNTS} GROUP BY ALL)
    LEFT JOIN area_list ON area_id = area_cd
    QUALIFY rank_no <= 10"""

HOUR_PROFILE = f"""
    SELECT area_cd, day_type, hour_of_day, count(*) AS readings, avg(people) AS mean_people, max(people) AS max_people,
           avg(CASE WHEN congest_rank >= 3 THEN 1 ELSE 0 END) AS crowded_share
    FROM (SELECT *, if(isodow(snap_hour) > 5, 'weekend', 'weekday') AS day_type, hour(snap_hour)::INT AS hour_of_day
          FROM {HOURLY_HEAD_COUNTS})
    GROUP BY ROLLUP (area_cd, day_type, hour_of_day)"""

SURGES = f"""
    SELECT today.area_cd, today.snap_hour, today.people, median(earlier.people) AS baseline,
           count(*)::INT AS baseline_days, today.people / baseline AS ratio
    FROM {HOURLY_HEAD_COUNTS} today JOIN {HOURLY_HEAD_COUNTS} earlier
      ON earlier.area_cd = today.area_cd AND hour(earlier.snap_hour) = hour(today.snap_hour)
     AND date_diff('day', earlier.snap_hour, today.snap_hour) BETWEEN 1 AND 7
    GROUP BY 1, 2, 3 HAVING today.people >= 1.5 * baseline"""

FORECAST_ACCURACY = f"""
    WITH forecasts AS (
        SELECT area_cd, date_trunc('hour', {reading_time(member("FCST_TIME"))}) AS target,
               date_diff('hour', snap_hour, target)::INT AS horizon,
               {positive_or_null(member("FCST_PPLTN_MAX"))} AS expected, {member("FCST_CONGEST_LVL")} AS expected_level
        FROM {entries(hourly_rows(POPULATION), "fcst_ppltn")})
    SELECT forecasts.area_cd, horizon, count(*) AS pairs, avg(abs(expected - people)) AS mean_abs_error,
           count(*) FILTER (expected_level = area_congest_lvl) AS level_hits
    FROM forecasts JOIN {HOURLY_HEAD_COUNTS} later ON later.area_cd = forecasts.area_cd AND later.snap_hour = target
    WHERE horizon >= 1 AND expected IS NOT NULL GROUP BY ALL"""
