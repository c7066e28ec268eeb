"""DuckDB SQL equivalents of the reports in ``bronze_audits``."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from areapulse.feeds import EVENT, FACILITY_FEEDS, FEEDS, Feed
from areapulse.plans.bronze_audits import DOCUMENTED_COLUMNS
from areapulse.plans.sql_fragments import hour, union_all


def _unpivot_columns(feeds: Iterable[Feed]) -> str:
    return union_all(
        f"""SELECT '{feed.table}' AS table_name, column_name, value
            FROM {feed.table} UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))"""
        for feed in feeds
    )


_DOCUMENTED = union_all(
    f"SELECT '{feed.table}' AS table_name, unnest({list(columns)}) AS column_name, true AS is_documented"
    for feed, columns in DOCUMENTED_COLUMNS.items()
)

DOCUMENTED_COLUMN_STATUSES = f"""
    SELECT table_name, column_name,
           CASE WHEN null_count IS NULL THEN 'missing' WHEN is_documented THEN 'ok' ELSE 'undocumented' END AS status,
           null_count
    FROM (SELECT table_name, column_name, count(*) - count(value) AS null_count
          FROM {_unpivot_columns(DOCUMENTED_COLUMNS)} GROUP BY ALL)
    FULL JOIN {_DOCUMENTED} USING (table_name, column_name)"""

COLUMN_PROFILE = f"""
    SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
           count(*) FILTER (value IN ('', '-', 'None', 'nan')) AS placeholder_count,
           count(DISTINCT value) AS distinct_count, max(strlen(value)) AS max_bytes,
           count(*) FILTER (strlen(value) > 65535) AS oversize_count
    FROM {_unpivot_columns(FEEDS)} GROUP BY ALL"""

_DROPPED_ROWS = union_all(f"""SELECT '{feed.table}' AS table_name, area_cd,
               CASE WHEN create_at <> first_value(create_at) OVER same_key THEN 'later'
                    WHEN area_cd IS DISTINCT FROM first_value(area_cd) OVER same_key THEN 'other_area'
                    ELSE 'same_area' END AS reason
        FROM {feed.table}
        WINDOW same_key AS (PARTITION BY {", ".join(feed.key)}, {hour()} ORDER BY create_at, area_cd NULLS FIRST)
        QUALIFY row_number() OVER same_key > 1""" for feed in FEEDS)

DEDUP_CONFLICTS = f"SELECT table_name, area_cd, reason, count(*) AS dropped_rows FROM {_DROPPED_ROWS} GROUP BY ALL"

_SPELLINGS = union_all(
    f"""SELECT '{feed.table}' AS table_name, {feed.key[0]} AS spelling, count(*) AS n
        FROM {feed.table} WHERE spelling IS NOT NULL GROUP BY ALL"""
    for feed in (EVENT, *FACILITY_FEEDS)
)

KEY_SPELLING_VARIANTS = f"""
    SELECT table_name,
           translate(trim(nfc_normalize(spelling), ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS folded_key,
           count(*) AS spellings, sum(n)::BIGINT AS row_count,
           first(spelling ORDER BY n DESC, spelling) AS main_spelling
    FROM {_SPELLINGS} GROUP BY ALL HAVING count(*) > 1"""
