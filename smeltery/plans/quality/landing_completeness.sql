-- uses: parsed_order_items
WITH calendar AS (
    SELECT unnest(generate_series(min(landing_date), max(landing_date), INTERVAL 1 DAY))::DATE AS landing_date
    FROM raw_order_items
), landed AS (
    SELECT landing_date, landing_date - order_date AS days_late, EXISTS (
        SELECT 1 FROM raw_order_items e
        WHERE e.order_id = p.order_id AND e.item_seq = p.item_seq AND e.landing_date < p.landing_date
    ) AS resent
    FROM parsed_order_items p
)
SELECT landing_date, count(resent) AS row_count, row_count = 0 AS file_missing,
    row_count - count(days_late) AS undated_rows, count(*) FILTER (days_late > 0) AS late_rows,
    greatest(max(days_late), 0)::INTEGER AS max_days_late, count(*) FILTER (resent) AS resent_rows
FROM calendar LEFT JOIN landed USING (landing_date)
GROUP BY landing_date
