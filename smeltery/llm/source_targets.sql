-- uses: document_words
WITH sources AS (
    SELECT source, sum(len(words))::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM document_words GROUP BY source
), levels AS (
    SELECT (sum(source_size) OVER () - 3 * coalesce(sum(source_size) OVER capped, 0))
           / (sum(weight) OVER () - coalesce(sum(weight) OVER capped, 0)) AS level
    FROM sources
    WINDOW capped AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT doc_id, len(words) AS size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM document_words d JOIN sources s ON d.source IS NOT DISTINCT FROM s.source
