SELECT account_id, api_name, max(greatest(accepted, 1)) FILTER (code = 40203) AS quota,
       count(*) FILTER (code = 40203) AS n_throttled,
       make_timestamp(max(micros) FILTER (code = 40203)) AS last_throttled_at
FROM (SELECT *, count(*) FILTER (code = 0) OVER (
                    PARTITION BY account_id, api_name ORDER BY micros
                    RANGE BETWEEN 59999999 PRECEDING AND 1 PRECEDING) AS accepted
      FROM calls)
GROUP BY ALL
