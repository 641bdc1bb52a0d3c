SELECT run_id,
       CASE WHEN NOT auto_paging THEN 'off' WHEN r.limit_per_request IS NOT NULL THEN 'given'
            WHEN NOT detect_limit THEN 'default' WHEN line_id IS NOT NULL THEN 'stored'
            ELSE 'probe' END AS size_source,
       CASE size_source WHEN 'given' THEN r.limit_per_request WHEN 'default' THEN 5000
                        WHEN 'stored' THEN s.limit_per_request END AS page_size,
       CASE WHEN size_source = 'off' OR page_size = 0 THEN 'single'
            WHEN concurrent THEN 'parallel' ELSE 'serial' END AS paging,
       rate_limit
FROM pull_runs r
LEFT JOIN (FROM stored_limits WHERE limit_per_request IS NOT NULL AND rate_limit IS NOT NULL) s
USING (account_id, api_name)
