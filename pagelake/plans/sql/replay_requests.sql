WITH failed_pages AS (
    SELECT *, code IS NULL OR code IN (-1, 40203, 500, 503) AS retryable
    FROM trimmed_pages WHERE kept AND code IS DISTINCT FROM 0
    QUALIFY bool_and(retryable) OVER (PARTITION BY chunk_id)
)
SELECT chunk_id, page_offset, api_name, page_limit, code AS last_code, n_responses,
       CAST(least(pow(2, n_responses - 1), 60) AS INTEGER) AS delay_s, n_responses >= 4 AS exhausted
FROM failed_pages
JOIN (SELECT chunk_id, page_offset, count(*) AS n_responses FROM replies GROUP BY ALL)
USING (chunk_id, page_offset)
