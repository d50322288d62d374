-- uses: current_grants, effective_group_members
SELECT * FROM (
    SELECT grantee AS principal, object_name, privilege, grantee AS granted_to, 0 AS hops FROM current_grants
    UNION ALL
    SELECT member_name, object_name, privilege, grantee, hops
    FROM current_grants JOIN effective_group_members ON group_name = grantee
)
WHERE principal NOT IN (SELECT group_name FROM group_members)
QUALIFY row_number() OVER (PARTITION BY principal, object_name, privilege ORDER BY hops, granted_to) = 1
