WITH tried AS (
    SELECT run_id, chunk_index, n_rows, coalesce(failed, true) AS lost,
           continue_on_error OR count(*) FILTER (lost) OVER (
               PARTITION BY run_id ORDER BY chunk_index, chunk_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0 AS reached
    FROM queue LEFT JOIN chunk_verdicts USING (chunk_id)
)
SELECT run_id, count(*) FILTER (reached AND NOT lost) AS n_finished,
       count(*) FILTER (reached AND lost) AS n_failed,
       count(*) FILTER (NOT reached) AS n_not_reached,
       CAST(coalesce(sum(n_rows) FILTER (reached AND NOT lost), 0) AS BIGINT) AS n_rows,
       min(chunk_index) FILTER (lost) AS first_failed_index,
       CASE WHEN n_failed = 0 THEN 'complete' WHEN continue_on_error THEN 'partial'
            ELSE 'stopped' END AS outcome
FROM pull_runs LEFT JOIN tried USING (run_id)
GROUP BY run_id, continue_on_error
