SELECT * FROM taxi_trips ORDER BY ALL NULLS LAST LIMIT 5
