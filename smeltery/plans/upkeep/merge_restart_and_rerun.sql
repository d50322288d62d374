-- uses: ranked_order_items
WITH stages (stage_name, loaded_before) AS (
    VALUES ('first_load', DATE '2026-01-01'), ('stopped_merge', DATE '2026-01-01'),
        ('run_1', DATE 'infinity'), ('run_2', DATE 'infinity'), ('run_3', DATE 'infinity')
), seen AS (
    SELECT * FROM stages LEFT JOIN ranked_order_items ON landing_date < loaded_before
    QUALIFY row_number() OVER (PARTITION BY stage_name, order_id, item_seq ORDER BY place) = 1
)
SELECT stage_name, count(order_id) AS line_items, count(DISTINCT order_id) AS orders,
    coalesce(sum(line_total), 0) AS revenue
FROM seen
GROUP BY 1
