"""DuckDB SQL reference queries for the ``maintenance`` jobs."""

from areapulse.feeds import FEEDS
from areapulse.plans.sql_fragments import hour, union_all

_HOURS = union_all(
    f"SELECT '{feed.table}' AS table_name, {hour()} AS snap_hour FROM {feed.table}"
    for feed in FEEDS
)

ROW_COUNTS_BEFORE_AND_AFTER_EXPIRY = f"""
    SELECT *, CASE WHEN snap_hour < (max(snap_hour) OVER ())::DATE - 2 THEN 0 ELSE rows_before END AS rows_after
    FROM (SELECT table_name, snap_hour, count(*) AS rows_before FROM {_HOURS} GROUP BY ALL)"""
