"""DuckDB SQL equivalent of the job output in ``runs``."""

from areapulse.plans.sql_fragments import stamp

RUN_LOG = f"""
    WITH batches AS (
        SELECT batch_id, count(*) AS documents, coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
               max(fetched_at) AS create_at, min(fetched) AS started, max(fetched) AS ended,
               date_trunc('hour', min(fetched)) AS due
        FROM (SELECT *, {stamp("fetched_at")} AS fetched FROM area_payloads) GROUP BY batch_id)
    SELECT batch_id, documents, body_bytes, create_at, date_diff('second', started, ended) AS seconds,
           strftime(due, '%Y-%m-%d-%H:%M:%S') AS due_at,
           if(due IS NULL, NULL, row_number() OVER (PARTITION BY due ORDER BY started, batch_id))::INT AS run_no,
           strftime(nullif((SELECT max(due) + INTERVAL 1 HOUR FROM batches WHERE due < own.due), due),
                    '%Y-%m-%d-%H:%M:%S') AS missed_since
    FROM batches own"""
