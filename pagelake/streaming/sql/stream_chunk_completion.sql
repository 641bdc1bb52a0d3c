WITH marked AS (
    SELECT *, lag(page_offset + n_rows) OVER (chunk ORDER BY page_offset) AS due_offset,
           min(page_offset) FILTER (code = 0 AND (
               n_rows = 0 OR NOT has_more
               OR has_more IS NULL AND (page_limit IS NULL OR page_limit > n_rows))) OVER chunk
               AS end_offset
    FROM replies WHERE is_last
    WINDOW chunk AS (PARTITION BY chunk_id)
)
SELECT chunk_id, count(*) AS n_pages, CAST(coalesce(sum(n_rows), 0) AS BIGINT) AS n_rows,
       end_offset,
       CASE WHEN bool_or(code IS DISTINCT FROM 0) THEN 'failed'
            WHEN bool_or(page_offset <> due_offset) THEN 'misaligned'
            WHEN end_offset IS NULL THEN 'open' ELSE 'complete' END AS status
FROM marked WHERE end_offset IS NULL OR page_offset <= end_offset
GROUP BY chunk_id, end_offset
