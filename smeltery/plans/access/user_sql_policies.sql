SELECT reader_name, region, count(*) AS row_count, count(DISTINCT seen) AS emails, min(seen) AS least_email
FROM (
    SELECT reader_name, region, if(reader_name = 'agent', email, concat('***', regexp_extract(email, '@[^@]*$'))) AS seen
    FROM raw_customers, (VALUES ('admin'), ('agent'), ('analyst')) readers(reader_name)
    WHERE reader_name = 'admin' OR region != 'Northmere'
)
GROUP BY ALL
