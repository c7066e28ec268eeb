"""DuckDB SQL equivalents of the ``weather`` reports."""

from areapulse.feeds import POPULATION, WEATHER
from areapulse.plans.sql_fragments import (
    dated,
    entries,
    hourly_rows,
    member,
    number,
    positive_or_null,
    reading_time,
)

FORECAST_ACCURACY = f"""
    WITH forecasts AS (
        SELECT area_cd, date_trunc('hour', {reading_time(member("FCST_TIME"))}) AS target,
               date_diff('hour', snap_hour, target)::INT AS horizon, {number(member("TEMP"))} AS expected,
               coalesce({member("PRECPT_TYPE")} IN ('비', '눈'), false) AS expected_wet
        FROM {entries(hourly_rows(WEATHER), "fcst24hours")}),
    outcomes AS (
        SELECT area_cd, snap_hour AS target, {number("temp")} AS measured,
               coalesce(precpt_type IN ('비', '눈'), false) AS wet
        FROM {hourly_rows(WEATHER)})
    SELECT horizon, count(*) AS pairs, avg(abs(expected - measured)) AS temp_error,
           count(*) FILTER (expected_wet AND wet) AS hits, count(*) FILTER (wet AND NOT expected_wet) AS misses,
           count(*) FILTER (expected_wet AND NOT wet) AS false_alarms
    FROM forecasts JOIN outcomes USING (area_cd, target) WHERE horizon >= 1 GROUP BY ALL"""

_WITH_LATEST_TIMESTAMP = f"(SELECT *, max(create_at) OVER (PARTITION BY area_cd) AS newest FROM {dated(WEATHER)})"

WARNING_LOG = f"""
    SELECT area_cd, {member("WARN_VAL")} AS warning, {member("WARN_STRESS")} AS grade,
           {member("ANNOUNCE_TIME")} AS announced, min(create_at) AS first_seen, max(create_at) AS last_seen,
           count(DISTINCT snap_hour) AS hours_listed, bool_or(create_at = newest) AS is_current
    FROM {entries(_WITH_LATEST_TIMESTAMP, "news_list")} WHERE area_cd IS NOT NULL AND warning IS NOT NULL GROUP BY ALL"""

AIR_QUALITY_EXPOSURE = f"""
    WITH readings AS MATERIALIZED (
        SELECT area_cd, snap_hour, {number("pm25")} AS dust, {positive_or_null("area_ppltn_max")} AS people,
               pm25_index IN ('나쁨', '매우나쁨') AS is_bad
        FROM {hourly_rows(WEATHER)} LEFT JOIN {hourly_rows(POPULATION)} USING (area_cd, snap_hour) WHERE dust >= 0)
    SELECT area_cd, snap_hour::DATE AS snap_date, count(*) AS hours, avg(dust) AS mean_pm25,
           sum(dust * people) / sum(people) AS weighted_pm25,
           max((SELECT avg(dust) FROM readings WHERE area_cd = own.area_cd
                AND date_diff('hour', snap_hour, own.snap_hour) BETWEEN 0 AND 23)) AS peak_24h,
           count(*) FILTER (is_bad) AS bad_hours, coalesce(sum(people) FILTER (is_bad), 0) AS exposed_person_hours
    FROM readings own GROUP BY area_cd, snap_date"""
