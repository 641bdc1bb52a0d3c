WITH attempts AS (
    SELECT request_id, code, code IS NULL OR code IN (-1, 40203, 500, 503) AS retryable,
           row_number() OVER (request ORDER BY attempt, call_id) AS place,
           count(*) OVER request AS n_calls,
           max(micros) OVER request - min(micros) OVER request AS span_us
    FROM calls WHERE purpose = 'data'
    WINDOW request AS (PARTITION BY request_id)
)
SELECT request_id, n_calls, code AS final_code,
       CASE WHEN code = 0 THEN 'ok' WHEN NOT retryable THEN 'fatal'
            WHEN place = 4 THEN 'exhausted' ELSE 'abandoned' END AS outcome,
       n_calls - place AS n_surplus, span_us
FROM attempts WHERE NOT retryable OR place = 4 OR place = n_calls
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY place) = 1
