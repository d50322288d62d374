-- uses: effective_group_members, silver_order_items
SELECT principal, is_admin,
    (SELECT count(*) FROM raw_order_items WHERE is_admin OR channel <> 'app') AS visible_bronze_rows,
    (SELECT count(DISTINCT category_name) FROM silver_order_items WHERE is_admin OR category_name <> 'Electronics')
        AS visible_categories,
    (SELECT coalesce(sum(line_total), 0) FROM silver_order_items WHERE is_admin OR category_name <> 'Electronics')
        AS visible_revenue
FROM (
    SELECT member_name AS principal, bool_or(group_name = 'admins') AS is_admin
    FROM effective_group_members
    WHERE NOT is_group
    GROUP BY 1
)
