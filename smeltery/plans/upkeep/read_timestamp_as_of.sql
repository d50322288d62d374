WITH earlier AS (SELECT DISTINCT snapshot_date FROM product_snapshots WHERE snapshot_date <= DATE '2026-01-02')
SELECT (SELECT count(*) - 1 FROM earlier)::INTEGER AS version_no, *
FROM product_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM earlier)
