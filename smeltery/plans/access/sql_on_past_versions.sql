-- uses: lines_by_version
SELECT read_name, order_date, version_no, count(*) AS line_items, count(DISTINCT order_id) AS orders,
    sum(line_total) AS revenue
FROM lines_by_version
JOIN (VALUES ('version', 3), ('timestamp', 2), ('current', 4)) states(read_name, version_no) USING (version_no)
WHERE channel != 'app'
GROUP BY ALL
