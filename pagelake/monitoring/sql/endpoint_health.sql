SELECT api_name, CAST(make_timestamp(micros) AS DATE) AS call_date, count(*) AS n_calls,
       count(*) FILTER (code = 0) AS n_ok, count(*) FILTER (code = 40203) AS n_throttled,
       count(*) FILTER (code IS NULL OR code IN (-1, 500, 503)) AS n_transient,
       count(*) FILTER (code NOT IN (0, 40203, -1, 500, 503)) AS n_fatal,
       count(DISTINCT account_id) AS n_accounts,
       CAST(coalesce(sum(n_rows) FILTER (code = 0), 0) AS BIGINT) AS n_rows,
       max(minute_calls) AS peak_minute_calls
FROM (SELECT *,
             count(*) OVER (PARTITION BY account_id, api_name, floor(micros / 60e6))
                 AS minute_calls
      FROM calls)
GROUP BY ALL
