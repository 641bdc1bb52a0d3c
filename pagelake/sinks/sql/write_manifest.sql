WITH statuses AS (
    SELECT chunk_id, run_id, chunk_index, n_rows,
           CASE WHEN skip_existing AND last_stage = 'done' THEN 'skipped'
                WHEN failed IS NULL THEN 'missing'
                WHEN failed THEN 'failed'
                WHEN n_rows = 0 THEN 'empty' ELSE 'written' END AS status,
           status NOT IN ('missing', 'failed') AS listed
    FROM queue LEFT JOIN progress USING (chunk_id) LEFT JOIN chunk_verdicts USING (chunk_id)
)
SELECT chunk_id, run_id, chunk_index, status,
       if(status IN ('written', 'empty'), n_rows, NULL) AS n_rows,
       if(listed,
          row_number() OVER (PARTITION BY run_id, listed ORDER BY chunk_index, chunk_id) - 1,
          NULL) AS list_position
FROM statuses
