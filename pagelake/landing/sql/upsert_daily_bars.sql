WITH stored AS (
    SELECT ts_code, trade_date, ["open", high, low, "close", vol] AS before FROM daily
    QUALIFY row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY row_id DESC) = 1
),
pulled AS (
    SELECT ts_code, trade_date, ["open", high, low, "close", vol] AS sent FROM landed_bars
    WHERE api_name = 'daily' AND len(texts) = len(fields)
      AND list_has_all(fields, ['ts_code', 'trade_date', 'open', 'high', 'low', 'close', 'vol'])
    QUALIFY row_number() OVER (PARTITION BY ts_code, trade_date
                               ORDER BY received_at DESC, response_id DESC, item_index DESC) = 1
)
SELECT ts_code, trade_date,
       bar[1] AS "open", bar[2] AS high, bar[3] AS low, bar[4] AS "close", bar[5] AS vol,
       CASE WHEN before IS NULL THEN 'inserted'
            WHEN bar IS DISTINCT FROM before THEN 'updated' ELSE 'unchanged' END AS outcome
FROM (SELECT *, coalesce(sent, before) AS bar
      FROM stored FULL JOIN pulled USING (ts_code, trade_date))
WHERE ts_code <> '' AND regexp_full_match(trade_date, '[0-9]{8}') AND trade_date >= '0001'
  AND try_strptime(trade_date, '%Y%m%d') IS NOT NULL
