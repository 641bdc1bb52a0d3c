SELECT response_id, chunk_id, code,
       CASE WHEN code = 0 THEN 'ok'
            WHEN code IS NULL OR code IN (-1, 40203, 500, 503) THEN 'retryable'
            ELSE 'fatal' END AS reply_class,
       CASE WHEN code = 0 THEN NULL WHEN body IS NULL THEN 'transport'
            WHEN code IS NULL THEN 'decode' ELSE 'service' END AS cause
FROM replies
