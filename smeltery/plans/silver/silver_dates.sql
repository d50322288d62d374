-- uses: typed_dates
SELECT * FROM typed_dates
WHERE order_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_date
    ORDER BY (day_name = upper(dayname(order_date)) AND "quarter" = quarter(order_date)) IS NOT TRUE,
        week_of_year NULLS LAST, day_name NULLS LAST, "quarter" NULLS LAST, "year" NULLS LAST
) = 1
