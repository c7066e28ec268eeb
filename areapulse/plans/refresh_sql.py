"""DuckDB SQL equivalents of the job outputs in ``refresh``."""

from areapulse.feeds import FEEDS
from areapulse.plans.silver_sql import all_model_rows
from areapulse.plans.sql_fragments import (
    first_per_hour,
    hour,
    loaded_rows,
    union_all,
    with_loaded_rows,
)

MODELS_AFTER_LOAD = all_model_rows(
    lambda feed: first_per_hour(feed, with_loaded_rows(feed))
)

REFRESH_ROW_COUNTS = "FROM " + union_all(
    f"""SELECT '{feed.table}' AS table_name, {hour()} AS snap_hour,
               count(*) - count(is_new) AS rows_before, count(is_new) AS rows_loaded,
               count(DISTINCT [{", ".join(feed.key)}]) AS rows_kept
        FROM {union_all([f"FROM {feed.table}", f"SELECT *, true AS is_new FROM {loaded_rows(feed)}"])} GROUP BY ALL"""
    for feed in FEEDS
)
