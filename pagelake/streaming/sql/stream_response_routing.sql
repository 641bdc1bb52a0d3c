SELECT api_name, CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS received_date,
       CASE WHEN code = 0 THEN 'ok'
            WHEN code IS NULL OR code IN (-1, 40203, 500, 503) THEN 'retryable'
            ELSE 'fatal' END AS reply_class,
       count(*) AS n_responses, count(DISTINCT chunk_id) AS n_chunks,
       CAST(coalesce(sum(n_rows), 0) AS BIGINT) AS n_rows
FROM replies GROUP BY ALL
