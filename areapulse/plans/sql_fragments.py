"""DuckDB SQL fragments shared by the ``*_sql`` modules. Each input table is queried as a view of the same name."""

from collections.abc import Iterable

from areapulse.feeds import AREA_COLUMN, Feed

CONGESTION_RANK = (
    "list_position(['여유', '보통', '약간 붐빔', '붐빔'], area_congest_lvl)::INT"
)

BODY_STATUS = """
    CASE WHEN coalesce(body, '') = '' THEN 'empty'
         WHEN NOT json_valid(body) THEN 'malformed'
         WHEN json_type(body, '$.CITYDATA') = 'OBJECT' THEN 'ok'
         ELSE 'malformed' END"""

SCREENED_DOCUMENTS = f"""(
    SELECT *, max(fetched_at) OVER (PARTITION BY batch_id) AS create_at,
           CASE WHEN area_id IN (SELECT area_id FROM area_list) THEN {BODY_STATUS} ELSE 'unlisted' END AS status
    FROM area_payloads)"""

SECTION_SHAPE = """
    CASE WHEN part IS NULL THEN 'missing'
         WHEN json_type(part) = 'NULL' THEN 'null'
         WHEN part::VARCHAR IN ('[]', '{}', '""', 'false') OR try_cast(part::VARCHAR AS DOUBLE) = 0 THEN 'empty'
         WHEN json_type(part) IN ('OBJECT', 'ARRAY') THEN lower(json_type(part))
         ELSE 'scalar' END"""


def union_all(queries: Iterable[str]) -> str:
    return "(" + "\nUNION ALL BY NAME\n".join(f"({query})" for query in queries) + ")"


def _parse_timestamp_strict(text: str, pattern: str) -> str:
    parsed = f"try_strptime({text}, '{pattern}')"
    return f"(CASE WHEN strftime({parsed}, '{pattern}') = {text} AND year({parsed}) > 0 THEN {parsed} END)"


def stamp(text: str = "create_at") -> str:
    return _parse_timestamp_strict(text, "%Y-%m-%d-%H:%M:%S")


def reading_time(text: str) -> str:
    return _parse_timestamp_strict(text, "%Y-%m-%d %H:%M")


def hour(text: str = "create_at") -> str:
    return f"date_trunc('hour', {stamp(text)})"


def period_date(position: int) -> str:
    """Return SQL for the start (1) or end (2) date of ``event_period``, which is NULL unless both dates are valid."""
    start, end = (
        _parse_timestamp_strict(f"split_part(event_period, '~', {index})", "%Y-%m-%d")
        for index in (1, 2)
    )
    is_valid_period = f"length(event_period) = 21 AND {start} - {end} IS NOT NULL"
    return f"(CASE WHEN {is_valid_period} THEN [{start}, {end}][{position}] END)::DATE"


def number(text: str) -> str:
    return rf"(CASE WHEN regexp_full_match({text}, '-?[0-9]{{1,12}}(\.[0-9]{{1,12}})?') THEN ({text})::DOUBLE END)"


def positive_or_null(text: str) -> str:
    return f"(CASE WHEN {number(text)} > 0 THEN {number(text)} END)"


def known(key: str) -> str:
    return f"{key} NOT IN ('', 'None')"


def member(name: str) -> str:
    return f"json_extract_string(entry, '$.{name}')"


def entries(rows: str, column: str) -> str:
    """Return SQL that explodes a JSON array column of ``rows`` into one row per object, aliased as ``entry``."""
    return f"""(
        SELECT * FROM (
            SELECT * EXCLUDE ({column}),
                   unnest(json_extract(CASE WHEN json_valid({column}) THEN {column} END, '$[*]')) AS entry
            FROM {rows})
        WHERE json_type(entry) = 'OBJECT')"""


def dated(feed: Feed) -> str:
    """Return SQL that selects rows with a valid batch timestamp and adds ``snap_hour``."""
    return f"(SELECT *, {hour()} AS snap_hour FROM {feed.table} WHERE snap_hour IS NOT NULL)"


def row_order(columns: Iterable[str]) -> str:
    return ", ".join(f'"{column}" NULLS FIRST' for column in columns)


def first_per_hour(
    feed: Feed, rows: str | None = None, late_columns: Iterable[str] = ()
) -> str:
    columns = [*feed.columns, *late_columns]
    return f"""(
        SELECT {", ".join(columns)} FROM {rows or feed.table}
        QUALIFY row_number() OVER (
            PARTITION BY {", ".join(feed.key)}, {hour()} ORDER BY create_at, {row_order(columns)}) = 1)"""


def hourly_rows(feed: Feed) -> str:
    """Return SQL for the first row per key and hour with its ``snap_hour``, excluding invalid keys and timestamps."""
    has_valid_key = (
        "area_cd IS NOT NULL" if feed.key == (AREA_COLUMN,) else known(feed.key[0])
    )
    return f"(SELECT *, {hour()} AS snap_hour FROM {first_per_hour(feed)} WHERE snap_hour IS NOT NULL AND {has_valid_key})"


def newest_batch(rows: str) -> str:
    return f"(SELECT * FROM {rows} WHERE area_cd IS NOT NULL QUALIFY rank() OVER (ORDER BY create_at DESC) = 1)"


def sections(feed: Feed) -> str:
    """Return SQL that selects valid documents and extracts the feed's section as ``part``."""
    return f"""(
        SELECT * EXCLUDE (body), '{feed.section}' AS section,
               json_extract(CASE WHEN status = 'ok' THEN body END, '$.CITYDATA.{feed.section}') AS part
        FROM {SCREENED_DOCUMENTS} WHERE status = 'ok')"""


def records(feed: Feed) -> str:
    """Return SQL that explodes the feed's section into one row per record, aliased as ``entry``."""
    array_expr = "CASE WHEN json_type(part) = 'OBJECT' AND len(json_keys(part)) > 0 THEN json_array(part) ELSE part END"
    return entries(
        f"(SELECT * REPLACE ({array_expr} AS part) FROM {sections(feed)})", "part"
    )


def json_leaves(rows: str) -> str:
    """Return SQL that flattens each ``entry`` in ``rows`` into a dotted ``path`` and ``value`` per leaf."""
    return f"""(
        WITH RECURSIVE walk AS (
            SELECT section, fetched_at, NULL::VARCHAR AS path, entry AS value FROM {rows}
            UNION ALL
            SELECT section, fetched_at, concat_ws('.', path, unnest(json_keys(value))),
                   unnest(json_extract(value, '$.*'))
            FROM walk WHERE json_type(value) = 'OBJECT')
        SELECT *, json_type(value) <> 'NULL' AS is_filled FROM walk WHERE json_type(value) IS DISTINCT FROM 'OBJECT')"""


def loaded_rows(feed: Feed) -> str:
    """Return SQL that extracts the declared bronze columns from the feed's records."""
    column_exprs = {"area_cd": "area_id", "create_at": "create_at"}
    for column, path in feed.members.items():
        column_exprs[column] = (
            f"CASE WHEN json_type(entry, '$.{path}') <> 'OBJECT' THEN {member(path)} END"
        )
    return f"(SELECT {', '.join(f'{column_exprs[column]} AS {column}' for column in feed.columns)} FROM {records(feed)})"


def with_loaded_rows(feed: Feed) -> str:
    return union_all([f"FROM {feed.table}", loaded_rows(feed)])
