SELECT call_id, request_id, CAST(row_number() OVER request - 1 AS INTEGER) AS retry_no,
       CAST(least(pow(2, retry_no - 1), 60) * 1000000 AS BIGINT) AS due_us,
       micros - lag(micros + CAST(latency_ms AS BIGINT) * 1000) OVER request AS pause_us,
       CASE WHEN pause_us IS NULL THEN 'unknown' WHEN pause_us < due_us THEN 'early'
            WHEN pause_us > due_us + due_us // 10 THEN 'late' ELSE 'on_time' END AS verdict
FROM calls WHERE purpose = 'data'
WINDOW request AS (PARTITION BY request_id ORDER BY attempt, call_id)
QUALIFY retry_no > 0
