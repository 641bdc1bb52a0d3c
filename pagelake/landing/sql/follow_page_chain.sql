WITH RECURSIVE steps AS MATERIALIZED (
    SELECT chunk_id, page_offset, n_rows,
           CASE WHEN code IS DISTINCT FROM 0 THEN 'failed'
                WHEN n_rows = 0 THEN 'empty_page'
                WHEN NOT has_more THEN 'no_more'
                WHEN has_more IS NULL AND (page_limit IS NULL OR page_limit > n_rows)
                THEN 'short_page' END AS stop_reason
    FROM replies WHERE is_last
),
walk(chunk_id, reached, n_pages, n_rows, stop_reason) AS (
    SELECT chunk_id, min(page_offset), 0::BIGINT, 0::BIGINT, NULL::VARCHAR FROM steps GROUP BY 1
    UNION ALL
    SELECT w.chunk_id, w.reached + coalesce(s.n_rows, 0), w.n_pages + if(s.n_rows IS NULL, 0, 1),
           w.n_rows + coalesce(s.n_rows, 0), if(s.chunk_id IS NULL, 'no_page', s.stop_reason)
    FROM walk w LEFT JOIN steps s ON s.chunk_id = w.chunk_id AND s.page_offset = w.reached
    WHERE w.stop_reason IS NULL
)
SELECT chunk_id, stop_reason, n_pages, n_rows,
       if(stop_reason IN ('no_page', 'failed'), reached, NULL) AS resume_offset
FROM walk WHERE stop_reason IS NOT NULL
