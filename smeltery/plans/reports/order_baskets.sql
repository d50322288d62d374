-- uses: current_lines, silver_products
SELECT order_id, count(*) AS line_items, count(DISTINCT product_id) AS products, sum(line_total) AS order_total,
    sum(quantity * p.weight_grams) FILTER (quantity > 0 AND p.weight_grams > 0) AS weight_grams,
    sum(quantity * length_cm * width_cm * height_cm)
        FILTER (quantity > 0 AND length_cm > 0 AND width_cm > 0 AND height_cm > 0) AS volume_cm3,
    count(*) FILTER (quantity > 0 AND (p.weight_grams > 0) IS NOT TRUE) AS unweighed_lines
FROM current_lines LEFT JOIN silver_products p USING (product_id)
GROUP BY 1
