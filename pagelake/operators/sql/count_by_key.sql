SELECT ts_code, count(*) AS "count" FROM daily WHERE ts_code IS NOT NULL GROUP BY ts_code
