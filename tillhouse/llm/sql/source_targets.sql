-- The columns of source_mix that don't depend on the draw.
WITH sized AS (
    SELECT doc_id, source, len(words) AS size FROM {{document_words}}
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
), levels AS (
    -- The words per unit of weight, if all sources that fill up before this one are full.
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER filling - source_size))
           / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS level
    FROM sources
    WINDOW filling AS (ORDER BY source_size / weight, source)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
