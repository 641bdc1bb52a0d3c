WITH applied AS (
    SELECT *, row_number() OVER (PARTITION BY output_dir, file_format, fields, entries
                                 ORDER BY started_at, run_id, chunk_index, chunk_id) AS turn
    FROM queue JOIN chunk_verdicts USING (chunk_id)
    WHERE api_name = 'daily' AND NOT failed
)
SELECT arg_min(chunk_id, turn) AS first_chunk_id,
       arg_max(chunk_id, turn) FILTER (turn = 1 OR NOT skip_existing) AS final_chunk_id,
       output_dir,
       arg_max(n_rows, turn) FILTER (turn = 1 OR NOT skip_existing) AS n_rows,
       count(*) FILTER (turn > 1 AND NOT skip_existing) AS n_replaced,
       count(*) FILTER (turn > 1 AND skip_existing) AS n_skipped
FROM applied GROUP BY output_dir, file_format, fields, entries
