SELECT call_id, account_id, api_name, coalesce(rate_limit, 60) AS quota,
       count(*) OVER earlier AS earlier_calls,
       if(quota > 0 AND earlier_calls >= quota, 60000000 - (micros - min(micros) OVER earlier), 0)
           AS wait_us
FROM calls LEFT JOIN stored_limits USING (account_id, api_name)
WINDOW earlier AS (PARTITION BY account_id, api_name ORDER BY micros
                   RANGE BETWEEN 59999999 PRECEDING AND 1 PRECEDING)
