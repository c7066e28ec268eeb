"""DuckDB SQL for the column completeness of the published tables after the hourly refresh."""

from areapulse.feeds import FEEDS
from areapulse.plans.silver import MODELS
from areapulse.plans.silver_sql import model_rows
from areapulse.plans.sql_fragments import first_per_hour, union_all, with_loaded_rows

_TABLES = {feed.table: first_per_hour(feed, with_loaded_rows(feed)) for feed in FEEDS}
_TABLES |= {
    model.name: f"({model_rows(model.name, lambda feed: _TABLES[feed.table])})"
    for model in MODELS
}

PUBLISHED_COLUMN_COMPLETENESS = "FROM " + union_all(
    f"""SELECT '{table_name}' AS table_name, column_name, row_count, filled
        FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {subquery})
        UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))"""
    for table_name, subquery in _TABLES.items()
)
