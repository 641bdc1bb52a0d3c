SELECT chunk_id, run_id, chunk_index, count(n_rows) AS n_pages,
       CAST(coalesce(sum(n_rows), 0) AS BIGINT) AS n_rows
FROM chunks LEFT JOIN (SELECT chunk_id, n_rows FROM replies WHERE is_last) USING (chunk_id)
GROUP BY ALL
