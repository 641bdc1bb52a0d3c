WITH requests AS (
    SELECT chunk_id, [string_split(nullif(sent[name], ''), ',') FOR name IN
                      ['ts_code', 'name', 'industry', 'area', 'list_status', 'list_date']] AS tests
    FROM queue WHERE api_name = 'stock_basic'
)
SELECT chunk_id, count(ts_code) AS n_stocks, min(ts_code) AS first_code, max(ts_code) AS last_code
FROM requests LEFT JOIN stock_basic
  ON (tests[1] IS NULL OR list_contains(tests[1], ts_code))
 AND (tests[2] IS NULL OR list_contains(tests[2], name))
 AND (tests[3] IS NULL OR list_contains(tests[3], industry))
 AND (tests[4] IS NULL OR list_contains(tests[4], area))
 AND (tests[5] IS NULL OR list_contains(tests[5], list_status))
 AND (tests[6] IS NULL OR list_contains(tests[6], list_date))
GROUP BY chunk_id
