WITH cut AS (
    SELECT chunk_id, run_id, row_offset,
           CASE WHEN NOT auto_paging OR limit_per_request = 0 OR page_limit IS NULL THEN 'unpaged'
                WHEN count(*) OVER chunk >= max_pages THEN 'max_pages' ELSE 'stopped' END AS reason
    FROM queue JOIN trimmed_pages USING (chunk_id)
    WHERE end_offset IS NULL AND chunk_id IN (SELECT chunk_id FROM chunk_verdicts WHERE NOT failed)
    WINDOW chunk AS (PARTITION BY chunk_id)
    QUALIFY page_offset = max(page_offset) OVER chunk AND has_more
        AND (row_limit IS NULL OR page_offset + n_rows < row_offset + row_limit)
),
edges AS (
    SELECT cut.*, unnest([row_offset, page_offset + n_rows]) AS edge
    FROM cut JOIN trimmed_pages USING (chunk_id)
)
SELECT chunk_id, run_id, reason, min(edge) AS resume_offset
FROM edges e
WHERE edge >= row_offset AND NOT EXISTS (
    FROM trimmed_pages p
    WHERE p.chunk_id = e.chunk_id AND edge >= p.page_offset AND edge < p.page_offset + p.n_rows
)
GROUP BY ALL
