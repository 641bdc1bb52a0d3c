SELECT key_position,
       CAST(row_number() OVER (PARTITION BY ts_code ORDER BY row_id) - 1 AS INTEGER)
           AS bar_position,
       ts_code, name, trade_date, "close"
FROM (SELECT ts_code, name,
             CAST(row_number() OVER (ORDER BY ts_code) - 1 AS INTEGER) AS key_position
      FROM stock_basic WHERE list_status = 'L' QUALIFY key_position < 10)
JOIN daily USING (ts_code)
QUALIFY bar_position < 5
