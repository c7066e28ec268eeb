"""DuckDB SQL equivalents of the reports in ``operations``."""

from areapulse.feeds import FEEDS
from areapulse.plans.silver import MODELS
from areapulse.plans.sql_fragments import (
    SCREENED_DOCUMENTS,
    SECTION_SHAPE,
    dated,
    newest_batch,
    sections,
    union_all,
)

REJECTIONS = f"""
    WITH rejected AS (
        SELECT area_id, batch_id, fetched_at, NULL AS section, nullif(status, 'ok') AS reason FROM {SCREENED_DOCUMENTS}
        UNION ALL
        SELECT area_id, batch_id, fetched_at, section,
               CASE WHEN {SECTION_SHAPE} = 'scalar' THEN 'scalar_section'
                    WHEN len(list_filter(json_type(part, '$[*]'), lambda kind: kind <> 'OBJECT')) > 0
                        THEN 'stray_elements' END
        FROM {union_all(map(sections, FEEDS))})
    SELECT area_id, section, reason, count(*) AS documents, count(DISTINCT batch_id) AS batches,
           min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM rejected WHERE reason IS NOT NULL GROUP BY ALL"""

_AREAS_PER_HOUR = union_all(
    f"""SELECT '{feed.table}' AS table_name, snap_hour, count(DISTINCT area_cd) AS areas
        FROM {dated(feed)} WHERE area_cd IS NOT NULL GROUP BY snap_hour"""
    for feed in FEEDS
)

HOURLY_COMPLETENESS = f"""
    WITH delivered AS MATERIALIZED {_AREAS_PER_HOUR},
    clock AS (
        SELECT DISTINCT unnest(generate_series(snap_hour, snap_hour + INTERVAL 7 DAY, INTERVAL 1 HOUR)) AS snap_hour
        FROM delivered),
    hours AS MATERIALIZED (
        SELECT table_name, snap_hour, coalesce(areas, 0) AS areas, date_diff('hour', coalesce(
                   (SELECT max(snap_hour) + INTERVAL 1 HOUR FROM delivered
                    WHERE table_name = grid.table_name AND snap_hour < grid.snap_hour),
                   (SELECT min(snap_hour) FROM delivered)), snap_hour) AS skipped
        FROM (SELECT *, unnest({[feed.table for feed in FEEDS]}) AS table_name FROM clock) grid
        LEFT JOIN delivered USING (table_name, snap_hour) WHERE snap_hour <= (SELECT max(snap_hour) FROM delivered))
    SELECT today.table_name, today.snap_hour, today.areas, median(earlier.areas) AS usual_areas,
           today.skipped::INT AS hours_skipped,
           coalesce(today.areas < 0.8 * usual_areas OR today.areas = 0 AND today.skipped >= 23, false) AS is_short
    FROM hours today LEFT JOIN hours earlier
      ON earlier.table_name = today.table_name AND hour(earlier.snap_hour) = hour(today.snap_hour)
     AND date_diff('day', earlier.snap_hour, today.snap_hour) BETWEEN 1 AND 7
    GROUP BY today.table_name, today.snap_hour, today.areas, today.skipped"""

AREAS_MISSING_FROM_SILVER = "FROM " + union_all(
    f"""SELECT '{model.name}' AS model, area_id, area_name,
               (SELECT max(create_at) FROM {dated(model.sources[0])} WHERE area_cd = area_id) AS last_seen,
               (SELECT max(create_at) FROM {newest_batch(model.sources[0].table)}) AS newest_batch
        FROM area_list ANTI JOIN {newest_batch(model.sources[0].table)} ON area_cd = area_id"""
    for model in MODELS
)
