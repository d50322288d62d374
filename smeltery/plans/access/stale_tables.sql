WITH last_writes AS (
    SELECT DISTINCT ON (object_name) object_name, event_time, source_tables
    FROM audit_events
    WHERE action_name = 'writeTable' AND status_code = 200 AND object_name IS NOT NULL
    ORDER BY object_name, event_time DESC, event_id DESC
)
SELECT t.object_name AS table_name, t.event_time AS written_at, count(*) AS newer_sources,
    max(s.event_time) AS source_written_at
FROM (SELECT object_name, event_time, unnest(list_distinct(source_tables)) AS source FROM last_writes) t
JOIN last_writes s ON s.object_name = t.source AND s.event_time > t.event_time
GROUP BY 1, 2
