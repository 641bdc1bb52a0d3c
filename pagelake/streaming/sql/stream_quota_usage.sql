SELECT account_id, api_name, make_timestamp(start_us) AS window_start,
       coalesce(rate_limit, 60) AS quota, count(*) AS n_calls,
       count(*) FILTER (code = 40203) AS n_throttled
FROM (SELECT *, (floor(micros / 30e6)::BIGINT - unnest([0, 1])) * 30000000 AS start_us FROM calls)
LEFT JOIN stored_limits USING (account_id, api_name)
GROUP BY account_id, api_name, start_us, rate_limit
HAVING quota > 0 AND n_calls > quota
