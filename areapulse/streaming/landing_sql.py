"""DuckDB SQL equivalents of the final output of the ``landing`` streams."""

from areapulse.plans.ingest_sql import ALL_LOADED_ROWS
from areapulse.plans.silver_sql import model_rows
from areapulse.plans.sql_fragments import BODY_STATUS, first_per_hour, hour, loaded_rows

LOADED_ROWS_PER_BATCH = f"""
    SELECT table_name, create_at, count(*) AS row_count, count(DISTINCT area_cd) AS areas
    FROM {ALL_LOADED_ROWS} GROUP BY ALL"""

EVENT_POPULATION_OF_LOADED_ROWS = model_rows(
    "silver_event_population", lambda feed: first_per_hour(feed, loaded_rows(feed))
)

FETCH_HEALTH = f"""
    SELECT {hour("fetched_at")} AS fetch_hour, count(*) AS fetches, count(*) FILTER (status = 'ok') AS ok_count,
           count(*) FILTER (status = 'empty') AS empty_count, count(*) FILTER (status = 'malformed') AS malformed_count,
           coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
    FROM (SELECT *, {BODY_STATUS} AS status FROM area_payloads) GROUP BY ALL"""
