-- uses: ranked_order_items
-- A version without lines has one row with a null key.
WITH loads (version_no, after_day, through_day) AS (
    VALUES (0, DATE '-infinity', DATE '2025-11-15'), (1, DATE '2025-11-15', DATE '2025-11-30'),
        (2, DATE '2025-11-30', DATE '2025-12-15'), (3, DATE '2025-12-15', DATE '2025-12-31'),
        (4, DATE '2025-12-31', DATE 'infinity')
)
SELECT version_no, landing_date > after_day AS loaded_now,
    min(landing_date) OVER (PARTITION BY version_no, order_id, item_seq) > after_day AS is_new, r.* EXCLUDE (place)
FROM loads LEFT JOIN ranked_order_items r ON landing_date <= through_day
QUALIFY row_number() OVER (PARTITION BY version_no, order_id, item_seq ORDER BY place) = 1
