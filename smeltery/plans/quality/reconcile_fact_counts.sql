-- uses: ranked_order_items
SELECT landing_date, count(*) AS raw_rows, count(*) FILTER (place IS NULL) AS rejected_rows,
    count(*) FILTER (place > 1) AS superseded_rows, count(*) FILTER (place = 1) AS loaded_rows,
    rejected_rows / raw_rows AS reject_rate
FROM (
    SELECT landing_date, place FROM ranked_order_items
    UNION ALL
    SELECT landing_date, NULL FROM parsed_order_items WHERE NOT accepted
)
GROUP BY landing_date
