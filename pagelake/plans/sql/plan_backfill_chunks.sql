WITH market AS (
    SELECT trade_date, day, row_number() OVER (ORDER BY day) AS day_no
    FROM (SELECT DISTINCT trade_date, try_strptime(trade_date, '%Y%m%d') AS day FROM daily
          WHERE regexp_full_match(trade_date, '[0-9]{8}') AND trade_date >= '0001')
    WHERE day IS NOT NULL
),
missing AS (
    SELECT ts_code, trade_date,
           day_no - row_number() OVER (PARTITION BY ts_code ORDER BY day_no) AS island
    FROM listed_stocks JOIN market ON listed_on IS NULL OR day >= listed_on
    ANTI JOIN daily USING (ts_code, trade_date)
)
SELECT ts_code, min(trade_date) AS start_date, max(trade_date) AS end_date,
       CAST(count(*) AS INTEGER) AS n_days
FROM missing GROUP BY ts_code, island
