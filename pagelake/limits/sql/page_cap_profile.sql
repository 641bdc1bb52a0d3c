SELECT account_id, api_name, last(cap ORDER BY sent_at, call_id) AS page_cap,
       make_timestamp(max(micros)) AS observed_at, count(*) AS n_observations, max(cap) AS max_cap
FROM calls WHERE code = 0 AND page_limit IS NULL AND n_rows IS NOT NULL
GROUP BY ALL
