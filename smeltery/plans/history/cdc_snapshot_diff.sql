-- uses: numbered_snapshots
WITH compared AS (
    SELECT snapshot_no, product_id, coalesce(later.attributes, earlier.attributes) AS shown,
        CASE WHEN earlier.attributes IS NULL THEN 'INSERT' WHEN later.attributes IS NULL THEN 'DELETE'
            ELSE 'UPDATE' END AS operation
    FROM numbered_snapshots later
    FULL JOIN (SELECT snapshot_no + 1 AS snapshot_no, product_id, attributes FROM numbered_snapshots) earlier
        USING (snapshot_no, product_id)
    WHERE later.attributes IS DISTINCT FROM earlier.attributes
)
SELECT snapshot_date, product_id, operation, shown[1] AS brand_code, shown[2] AS category_code,
    shown[3] AS weight_grams, shown[4] AS rating_count
FROM compared JOIN (SELECT DISTINCT snapshot_no, snapshot_date FROM numbered_snapshots) USING (snapshot_no)
WHERE snapshot_no > 1
