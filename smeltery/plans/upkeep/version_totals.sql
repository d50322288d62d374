-- uses: lines_by_version
-- The version history without its commit times.
SELECT version_no, CASE WHEN version_no = 0 THEN 'CREATE' ELSE 'MERGE' END AS operation,
    count(*) FILTER (is_new) AS inserted_rows, count(*) FILTER (loaded_now AND NOT is_new) AS updated_rows,
    count(order_id) AS total_rows, coalesce(sum(line_total), 0) AS revenue
FROM lines_by_version
GROUP BY version_no
