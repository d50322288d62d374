WITH RECURSIVE links AS (
    SELECT DISTINCT unnest(source_tables) AS read_table, object_name AS written_table FROM audit_events
    WHERE action_name = 'writeTable' AND status_code = 200 AND object_name IS NOT NULL
), walks (upstream_table, downstream_table, hops) USING KEY (upstream_table, downstream_table) AS (
    SELECT read_table, written_table, 1 FROM links WHERE read_table IS NOT NULL
    UNION ALL
    SELECT DISTINCT w.upstream_table, l.written_table, w.hops + 1
    FROM walks w JOIN links l ON l.read_table = w.downstream_table
    ANTI JOIN recurring.walks known
        ON known.upstream_table = w.upstream_table AND known.downstream_table = l.written_table
)
SELECT * FROM walks WHERE upstream_table <> downstream_table
