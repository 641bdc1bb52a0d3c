SELECT account_id, api_name, request_id,
       CASE WHEN code IS DISTINCT FROM 0 THEN 'default' WHEN page_limit IS NULL THEN 'direct'
            ELSE 'fallback' END AS decided_by,
       CASE decided_by WHEN 'default' THEN 5000 WHEN 'direct' THEN cap ELSE page_limit END
           AS page_size,
       count(*) OVER probe AS n_calls,
       decided_by = 'fallback' AND has_more IS TRUE AND coalesce(n_rows, 0) < page_limit
           AS overstated
FROM calls WHERE purpose = 'size_probe'
WINDOW probe AS (PARTITION BY account_id, api_name, request_id)
QUALIFY row_number() OVER (probe ORDER BY code IS DISTINCT FROM 0, attempt, call_id) = 1
