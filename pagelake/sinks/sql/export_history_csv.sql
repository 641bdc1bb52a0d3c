SELECT row_number() OVER (ORDER BY row_id) - 1 AS position, nullif(ts_code, '') AS ts_code,
       trade_date, "open", high, low, "close", vol
FROM daily WHERE trade_date BETWEEN '20200101' AND '20201231'
