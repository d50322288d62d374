-- uses: silver_audit_events
WITH RECURSIVE done AS (
    SELECT DISTINCT event_id, event_time, action_name, principal, object_name FROM audit_events WHERE status_code = 200
), table_reads AS (
    SELECT * FROM done WHERE action_name = 'readTable' AND principal IS NOT NULL AND object_name IS NOT NULL
), periods AS (
    SELECT object_name, grantee, d.action_name, d.event_time AS since,
        lead(d.event_time, 1, TIMESTAMP 'infinity')
            OVER (PARTITION BY object_name, grantee ORDER BY d.event_time, event_id) AS until
    FROM done d JOIN silver_audit_events USING (event_id)
    WHERE d.action_name IN ('grant', 'revoke') AND privilege = 'SELECT'
), chains (principal, grantee, joined_at, left_at) AS (
    SELECT principal, principal, TIMESTAMP '-infinity', TIMESTAMP 'infinity' FROM table_reads
    UNION
    SELECT principal, group_name, greatest(joined_at, valid_from), least(left_at, valid_to)
    FROM chains JOIN membership_periods ON member_name = grantee
    WHERE joined_at < left_at
), routes AS (
    SELECT * FROM table_reads JOIN chains USING (principal) WHERE event_time >= joined_at AND event_time < left_at
), covered AS (
    SELECT event_id
    FROM routes JOIN periods p USING (object_name, grantee)
    WHERE p.action_name = 'grant' AND event_time >= since AND event_time < until
), owned AS (
    SELECT event_id
    FROM routes r JOIN object_owners o ON lower(owner_name) = lower(grantee)
    WHERE o.object_name IN (r.object_name, split_part(r.object_name, '.', 1), regexp_extract(r.object_name, '^[^.]*(\.[^.]*)?'))
)
SELECT principal, object_name, count(*) AS read_count, count(*) FILTER (event_id IN (FROM owned)) AS owner_reads,
    max(event_time) AS last_read_at
FROM table_reads ANTI JOIN covered USING (event_id)
GROUP BY 1, 2
