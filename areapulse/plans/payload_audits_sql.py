"""DuckDB SQL equivalents of the reports in ``payload_audits``."""

from areapulse.feeds import FEEDS
from areapulse.plans.sql_fragments import (
    SECTION_SHAPE,
    json_leaves,
    records,
    sections,
    union_all,
)

SECTION_SHAPES = f"""
    WITH shaped AS (SELECT batch_id, section, part, {SECTION_SHAPE} AS shape FROM {union_all(map(sections, FEEDS))})
    SELECT batch_id, section, shape, count(*) AS documents,
           sum(CASE shape WHEN 'object' THEN 1
                          WHEN 'array' THEN len(list_filter(json_type(part, '$[*]'), lambda kind: kind = 'OBJECT'))
                          ELSE 0 END)::BIGINT AS records
    FROM shaped GROUP BY ALL"""

DISCOVERED_FIELDS = f"""
    SELECT section, path, count(*) AS records, count(*) FILTER (is_filled) AS filled, min(fetched_at) AS first_seen
    FROM {json_leaves(union_all(map(records, FEEDS)))} GROUP BY ALL"""
