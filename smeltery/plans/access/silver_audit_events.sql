WITH parsed AS (
    SELECT *, CASE WHEN json_valid(request_params) AND regexp_matches(request_params, '^\s*\{')
        THEN request_params END AS params
    FROM (SELECT DISTINCT * FROM audit_events)
)
SELECT event_id, event_time, action_name,
    CASE WHEN request_params IS NULL THEN 'missing' WHEN params IS NULL THEN 'malformed' ELSE 'valid' END
        AS params_state,
    CASE WHEN json_type(params, '$.client') = 'VARCHAR' THEN params ->> '$.client' END AS client,
    CASE WHEN json_type(params, '$.grantee') = 'VARCHAR' THEN params ->> '$.grantee' END AS grantee,
    CASE WHEN json_type(params, '$.privilege') = 'VARCHAR' THEN params ->> '$.privilege' END AS privilege,
    CASE WHEN json_type(params, '$.rows') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(params ->> '$.rows' AS BIGINT) END
        AS rows_touched
FROM parsed
