WITH ranges AS (
    SELECT coalesce(sent['start_date'], '') AS start_date,
           coalesce(sent['end_date'], '') AS end_date, count(*) AS n_chunks
    FROM queue WHERE api_name = 'daily' GROUP BY ALL
)
SELECT start_date, end_date, n_chunks, CAST(coalesce(sum(n_bars), 0) AS BIGINT) AS n_rows,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM ranges
LEFT JOIN (SELECT trade_date, count(*) AS n_bars FROM daily GROUP BY trade_date)
  ON trade_date >= start_date AND (end_date = '' OR trade_date <= end_date)
WHERE start_date <> '' OR end_date <> ''
GROUP BY ALL
