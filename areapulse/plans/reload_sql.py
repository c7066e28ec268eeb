"""DuckDB SQL equivalent of the job output in ``reload``."""

from areapulse.feeds import FEEDS
from areapulse.plans.sql_fragments import BODY_STATUS, stamp, union_all

_RECORD_COUNTS = union_all(
    f"""SELECT area_id, create_at, was_listed, is_listed, '{feed.table}' AS place,
               json_extract(CASE WHEN status = 'ok' THEN body END, '$.CITYDATA.{feed.section}') AS part
        FROM documents""" for feed in FEEDS
)

COUNTS_BEFORE_AND_AFTER_RELOAD = f"""
    WITH stamped AS (
        SELECT *, max(fetched_at) OVER (PARTITION BY batch_id) AS create_at, {BODY_STATUS} AS status
        FROM area_payloads),
    documents AS MATERIALIZED (
        SELECT *, was_listed OR area_id IN (SELECT area_id FROM area_list) AS is_listed FROM (
            SELECT *, coalesce((
                SELECT action = 'add' FROM area_list_changes edit
                WHERE edit.area_id = stamped.area_id AND changed_at <= create_at AND action IN ('add', 'remove')
                    AND {stamp("changed_at")} IS NOT NULL
                ORDER BY changed_at DESC, action DESC LIMIT 1), false) AS was_listed
            FROM stamped)),
    records AS (
        SELECT *, CASE json_type(part)
            WHEN 'OBJECT' THEN least(len(json_keys(part)), 1)
            WHEN 'ARRAY' THEN len(list_filter(json_type(part, '$[*]'), lambda kind: kind = 'OBJECT'))
            ELSE 0 END AS records
        FROM {_RECORD_COUNTS}),
    counted(place, area_cd, create_at, earlier, later) AS (
        SELECT place, area_id, create_at, records * was_listed::INT, records * is_listed::INT FROM records
        UNION ALL SELECT if(was_listed, status, 'unlisted'), area_id, create_at, 1, 0 FROM documents
        UNION ALL SELECT if(is_listed, status, 'unlisted'), area_id, create_at, 0, 1 FROM documents)
    SELECT place, area_cd, create_at, sum(earlier)::BIGINT AS count_before, sum(later)::BIGINT AS count_after
    FROM counted WHERE place <> 'ok' AND earlier + later > 0 GROUP BY ALL"""
