SELECT
    CASE WHEN regexp_full_match("date", ' *[0-9]{2}-[0-9]{2}-[0-9]{4} *') AND "date" NOT LIKE '%-0000%'
        THEN CAST(try_strptime(trim("date", ' '), '%d-%m-%Y') AS DATE) END AS order_date,
    TRY_CAST(regexp_extract("year", '^[[:space:]]*[+-]?[0-9]+[[:space:]]*$') AS INTEGER) AS "year",
    upper(trim(day_name, ' ')) AS day_name,
    TRY_CAST(regexp_extract("quarter", '^[[:space:]]*[+-]?[0-9]+[[:space:]]*$') AS INTEGER) AS "quarter",
    TRY_CAST(regexp_extract(week_of_year, '^[[:space:]]*[+-]?[0-9]+[[:space:]]*$') AS INTEGER) AS week_of_year
FROM raw_dates
