SELECT principal, object_name, count(*) FILTER (status_code = 200) AS allowed_reads,
    count(*) FILTER (status_code = 403) AS denied_reads, count(*) - allowed_reads - denied_reads AS other_reads,
    min(denied_at) AS first_denied_at,
    count(*) FILTER (status_code = 200 AND event_time > denied_at) AS allowed_after_denial
FROM (
    SELECT *, min(event_time) FILTER (status_code = 403) OVER (PARTITION BY principal, object_name) AS denied_at
    FROM (SELECT DISTINCT * FROM audit_events)
    WHERE action_name = 'readTable' AND regexp_full_match(object_name, '[^.]*\.bronze\.[^.]*')
)
GROUP BY 1, 2
