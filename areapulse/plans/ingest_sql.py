"""DuckDB SQL reference queries for the ``ingest`` jobs."""

from areapulse import feeds
from areapulse.plans.sql_fragments import (
    SCREENED_DOCUMENTS,
    json_leaves,
    loaded_rows,
    records,
    union_all,
)

DOCUMENT_STATUSES = (
    f"SELECT fetch_id, batch_id, area_id, create_at, status FROM {SCREENED_DOCUMENTS}"
)

LOADED_CHARGERS = f"FROM {loaded_rows(feeds.CHARGER)}"
LOADED_EVENTS = f"FROM {loaded_rows(feeds.EVENT)}"
LOADED_COMMERCE = f"FROM {loaded_rows(feeds.COMMERCE)}"
LOADED_POPULATION = f"FROM {loaded_rows(feeds.POPULATION)}"
LOADED_PARKING = f"FROM {loaded_rows(feeds.PARKING)}"
LOADED_ROADS = f"FROM {loaded_rows(feeds.ROAD)}"
LOADED_BIKES = f"FROM {loaded_rows(feeds.BIKE)}"
LOADED_SUBWAY = f"FROM {loaded_rows(feeds.SUBWAY)}"
LOADED_WEATHER = f"FROM {loaded_rows(feeds.WEATHER)}"

ALL_LOADED_ROWS = union_all(
    f"SELECT '{feed.table}' AS table_name, area_cd, create_at FROM {loaded_rows(feed)}"
    for feed in feeds.FEEDS
)
LOADED_ROW_COUNTS = f"SELECT table_name, area_cd, create_at, count(*) AS row_count FROM {ALL_LOADED_ROWS} GROUP BY ALL"

WIDENED_PARKING_COLUMNS = f"""
    WITH given AS (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM bronze_prk_stts) ON COLUMNS(*) INTO NAME column_name VALUE filled),
    appended AS (
        SELECT lower(replace(path, '.', '_')) AS column_name, count(*) FILTER (is_filled) AS filled
        FROM {json_leaves(records(feeds.PARKING))} WHERE column_name NOT IN ('area_cd', 'create_at') GROUP BY ALL
        UNION ALL
        SELECT unnest(['area_cd', 'create_at']), count(*) FROM {records(feeds.PARKING)})
    SELECT column_name, given.filled IS NULL AS is_new,
           coalesce(given.filled, 0) AS old_filled, coalesce(appended.filled, 0) AS new_filled
    FROM given FULL JOIN appended USING (column_name)"""
