-- uses: current_lines, lines_before_last_delivery
SELECT order_id, item_seq, CASE WHEN r.line_total IS NULL THEN 'removed' ELSE 'reverted' END AS effect,
    u.line_total AS undone_total, r.line_total AS restored_total
FROM (
    SELECT * EXCLUDE (landing_date) FROM current_lines
    EXCEPT
    SELECT * EXCLUDE (landing_date) FROM lines_before_last_delivery
) u
LEFT JOIN lines_before_last_delivery r USING (order_id, item_seq)
