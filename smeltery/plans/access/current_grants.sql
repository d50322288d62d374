-- uses: silver_audit_events
SELECT object_name, grantee, privilege, event_time AS granted_at, principal AS granted_by
FROM silver_audit_events
JOIN (SELECT DISTINCT event_id, object_name, principal, status_code FROM audit_events) USING (event_id)
WHERE action_name IN ('grant', 'revoke') AND status_code = 200
    AND object_name IS NOT NULL AND grantee IS NOT NULL AND privilege IS NOT NULL
QUALIFY action_name = 'grant'
    AND row_number() OVER (PARTITION BY object_name, grantee, privilege ORDER BY event_time DESC, event_id DESC) = 1
