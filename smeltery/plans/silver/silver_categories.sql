SELECT lower(trim(category_code, ' ')) AS category_code, min(trim(category_name, ' ')) AS category_name
FROM raw_categories
GROUP BY 1
