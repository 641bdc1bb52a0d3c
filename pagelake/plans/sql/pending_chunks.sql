SELECT chunk_id, run_id, chunk_index,
       CASE WHEN n_starts IS NULL THEN 'new' WHEN last_stage = 'done' THEN 'overwrite'
            WHEN last_stage = 'failed' THEN 'failed' ELSE 'interrupted' END AS reason,
       coalesce(n_starts, 0) AS n_starts
FROM queue LEFT JOIN progress USING (chunk_id)
WHERE last_stage IS DISTINCT FROM 'done' OR NOT skip_existing
