WITH new_caps AS (
    SELECT account_id, api_name, last(cap ORDER BY sent_at, call_id) AS new_cap FROM calls
    WHERE purpose = 'size_probe' AND code = 0 AND page_limit IS NULL AND n_rows IS NOT NULL
    GROUP BY ALL
),
new_rates AS (
    SELECT account_id, api_name,
           greatest(count(*) FILTER (code = 0 AND newest - micros < 60000000), 1) AS new_rate
    FROM (SELECT *, max(micros) OVER (PARTITION BY account_id, api_name) AS newest
          FROM calls WHERE purpose = 'rate_probe')
    GROUP BY ALL
)
SELECT account_id, api_name, coalesce(new_cap, s.limit_per_request) AS limit_per_request,
       coalesce(new_rate, s.rate_limit) AS rate_limit,
       CASE WHEN line_id IS NULL THEN 'inserted'
            WHEN coalesce(new_cap, s.limit_per_request) IS DISTINCT FROM s.limit_per_request
              OR coalesce(new_rate, s.rate_limit) IS DISTINCT FROM s.rate_limit THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM stored_limits s
FULL JOIN new_caps USING (account_id, api_name)
FULL JOIN new_rates USING (account_id, api_name)
