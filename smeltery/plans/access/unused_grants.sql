-- uses: silver_audit_events, current_grants, effective_group_members
WITH table_reads AS (
    SELECT principal, object_name, event_time FROM audit_events WHERE action_name = 'readTable' AND status_code = 200
), uses AS (
    SELECT principal AS grantee, object_name, event_time FROM table_reads
    UNION ALL
    SELECT group_name, object_name, event_time FROM table_reads JOIN effective_group_members ON member_name = principal
), changes AS (
    SELECT * FROM silver_audit_events
    JOIN (SELECT DISTINCT event_id, object_name FROM audit_events WHERE status_code = 200) USING (event_id)
    WHERE privilege = 'SELECT'
), unbroken AS (
    SELECT g.object_name, g.grantee, min(g.event_time) AS held_since
    FROM changes g
    ANTI JOIN changes r ON r.object_name = g.object_name AND r.grantee = g.grantee AND r.action_name = 'revoke'
        AND (r.event_time, r.event_id) > (g.event_time, g.event_id)
    WHERE g.action_name = 'grant'
    GROUP BY ALL
)
SELECT g.object_name, g.grantee, granted_at, granted_by, held_since
FROM current_grants g JOIN unbroken USING (object_name, grantee)
ANTI JOIN uses u ON u.object_name = g.object_name AND u.grantee = g.grantee AND u.event_time >= held_since
WHERE privilege = 'SELECT'
