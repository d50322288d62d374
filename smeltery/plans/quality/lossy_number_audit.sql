-- uses: parsed_order_items
SELECT column_name, raw_text, parsed::DECIMAL(14, 6) AS parsed_value, count(*) AS row_count, sum(line_total) AS revenue
FROM (
    SELECT unnest(['unit_price', 'tax_amount', 'discount_pct']) AS column_name,
        unnest([unit_price, tax_amount, discount_pct]) AS raw_text,
        unnest([price_value, tax_value, discount_value]) AS parsed, line_total
    FROM parsed_order_items
    WHERE accepted
)
WHERE NOT CASE WHEN column_name = 'discount_pct'
    THEN regexp_full_match(trim(raw_text, ' '), '-?[0-9]+(\.[0-9]+)? ?%')
    ELSE regexp_full_match(trim(raw_text, ' '), '-?\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?( USD)?') END
GROUP BY 1, 2, 3
