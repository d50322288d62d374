-- uses: current_lines, lines_before_last_delivery
WITH won AS (SELECT * FROM current_lines EXCEPT SELECT * FROM lines_before_last_delivery)
SELECT 'insert' AS change_type, * FROM won ANTI JOIN lines_before_last_delivery USING (order_id, item_seq)
UNION ALL
SELECT 'update_after', * FROM won SEMI JOIN lines_before_last_delivery USING (order_id, item_seq)
UNION ALL
SELECT 'update_before', * FROM lines_before_last_delivery SEMI JOIN won USING (order_id, item_seq)
