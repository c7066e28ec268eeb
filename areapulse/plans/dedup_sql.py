"""DuckDB SQL equivalents of the jobs in ``dedup``."""

from areapulse import feeds
from areapulse.plans.sql_fragments import (
    first_per_hour,
    hour,
    loaded_rows,
    union_all,
    with_loaded_rows,
)

FIRST_CHARGER_ROWS = f"FROM {first_per_hour(feeds.CHARGER)}"
FIRST_EVENT_ROWS = f"FROM {first_per_hour(feeds.EVENT)}"
FIRST_COMMERCE_ROWS = f"FROM {first_per_hour(feeds.COMMERCE)}"
FIRST_POPULATION_ROWS = f"FROM {first_per_hour(feeds.POPULATION)}"
FIRST_PARKING_ROWS = f"FROM {first_per_hour(feeds.PARKING)}"
FIRST_ROAD_ROWS = f"FROM {first_per_hour(feeds.ROAD)}"
FIRST_BIKE_ROWS = f"FROM {first_per_hour(feeds.BIKE)}"
FIRST_SUBWAY_ROWS = f"FROM {first_per_hour(feeds.SUBWAY)}"
FIRST_WEATHER_ROWS = f"FROM {first_per_hour(feeds.WEATHER)}"

FIRST_BIKE_ROWS_WITH_LATE_COLUMNS = (
    f"FROM {first_per_hour(feeds.BIKE, late_columns=['sbike_ebike_cnt'])}"
)

ROW_COUNTS_BEFORE_AND_AFTER = "FROM " + union_all(
    f"""SELECT '{feed.table}' AS table_name, {hour()} AS snap_hour,
               count(*) AS rows_before, count(DISTINCT [{", ".join(feed.key)}]) AS rows_after
        FROM {feed.table} GROUP BY ALL""" for feed in feeds.FEEDS
)

MERGED_BIKE_HOURS = f"""
    FROM {first_per_hour(feeds.BIKE, with_loaded_rows(feeds.BIKE))}
    SEMI JOIN (SELECT DISTINCT {hour()} AS touched FROM {loaded_rows(feeds.BIKE)})
      ON touched IS NOT DISTINCT FROM {hour()}"""
