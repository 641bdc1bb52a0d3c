SELECT run_id, q.api_name, concurrent, count(*) AS n_responses,
       count(*) FILTER (code IS DISTINCT FROM 0) AS n_failed,
       CAST(coalesce(sum(n_rows) FILTER (is_last), 0) AS BIGINT) AS n_rows,
       (epoch_us(max(received_at)) - epoch_us(started_at)) / 1000000 AS elapsed_s,
       if(elapsed_s > 0, coalesce(sum(n_rows) FILTER (is_last), 0) / elapsed_s, 0) AS rows_per_s
FROM queue q JOIN replies USING (chunk_id)
GROUP BY run_id, q.api_name, concurrent, started_at
