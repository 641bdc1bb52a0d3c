WITH observed AS (
    SELECT account_id, api_name, cap, micros, call_id,
           lag(cap) OVER (PARTITION BY account_id, api_name ORDER BY micros, call_id) AS cap_before
    FROM calls WHERE code = 0 AND page_limit IS NULL AND cap > 0
)
SELECT account_id, api_name, cap AS page_cap, cap_before AS previous_cap,
       make_timestamp(micros) AS since_at
FROM observed WHERE cap IS DISTINCT FROM cap_before
QUALIFY row_number() OVER (PARTITION BY account_id, api_name ORDER BY micros DESC, call_id DESC) = 1
