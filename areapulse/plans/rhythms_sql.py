"""DuckDB SQL equivalent of the hourly means from which ``rhythms`` builds its daily profiles."""

from areapulse.plans.population_sql import HOURLY_HEAD_COUNTS

MEANS_BY_HOUR_OF_DAY = f"""
    SELECT area_cd, sum(readings) AS readings, list(people ORDER BY time_of_day) AS means
    FROM (SELECT area_cd, hour(snap_hour) AS time_of_day, avg(people) AS people, count(*) AS readings
          FROM {HOURLY_HEAD_COUNTS} GROUP BY ALL)
    GROUP BY ALL HAVING count(*) = 24"""
