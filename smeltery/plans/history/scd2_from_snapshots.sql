-- uses: numbered_snapshots
WITH runs AS (
    SELECT *, snapshot_no - row_number() OVER (PARTITION BY product_id, attributes ORDER BY snapshot_no) AS run
    FROM numbered_snapshots
), periods AS (
    SELECT product_id, brand_code, category_code, weight_grams, rating_count, run, min(snapshot_date) AS start_at,
        max(snapshot_no) + 1 AS snapshot_no
    FROM runs
    GROUP BY ALL
)
SELECT periods.* EXCLUDE (run, snapshot_no), snapshot_date AS end_at
FROM periods LEFT JOIN (SELECT DISTINCT snapshot_no, snapshot_date FROM numbered_snapshots) USING (snapshot_no)
