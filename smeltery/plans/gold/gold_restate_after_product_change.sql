-- uses: silver_order_items
WITH newest AS (
    SELECT product_id, lower(trim(brand_code, ' ')) AS brand, lower(trim(category_code, ' ')) AS category
    FROM product_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM product_snapshots)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY brand NULLS LAST, category NULLS LAST) = 1
), states AS (
    SELECT false AS restated, order_date, category_name, brand_name, line_total FROM silver_order_items
    UNION ALL
    SELECT true, order_date, category_name, brand_name, line_total
    FROM current_lines
    LEFT JOIN newest p USING (product_id)
    LEFT JOIN silver_brands b ON b.brand_code = p.brand
    LEFT JOIN silver_categories c ON c.category_code = p.category
)
SELECT order_date, category_name, brand_name,
    coalesce(sum(line_total) FILTER (NOT restated), 0) AS revenue_before,
    coalesce(sum(line_total) FILTER (restated), 0) AS revenue_after,
    count(*) FILTER (NOT restated) AS lines_before, count(*) FILTER (restated) AS lines_after
FROM states
GROUP BY order_date, category_name, brand_name
HAVING revenue_before <> revenue_after OR lines_before <> lines_after
