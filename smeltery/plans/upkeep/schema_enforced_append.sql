SELECT extract_date, count(*) AS offered_rows,
    count(*) FILTER (order_id IS NULL OR amount IS NULL OR order_time IS NULL) AS bad_rows,
    bad_rows = 0 AS appended, CASE WHEN appended THEN offered_rows ELSE 0 END AS stored_rows
FROM raw_orders
GROUP BY extract_date
