WITH expected AS (SELECT DISTINCT chunk_id, ts_code, trade_date, true AS asked FROM selected_bars),
received AS (
    SELECT DISTINCT chunk_id, ts_code, trade_date, true AS came FROM landed_bars WHERE is_last
),
compared AS (
    FROM expected FULL JOIN received USING (chunk_id, ts_code, trade_date)
    WHERE ts_code IS NOT NULL AND trade_date IS NOT NULL
)
SELECT chunk_id, count(asked) AS n_expected, count(came) AS n_received,
       count(asked) FILTER (came IS NULL) AS n_missing,
       count(came) FILTER (asked IS NULL AND trade_date > '20210430') AS n_newer,
       count(came) FILTER (asked IS NULL AND trade_date <= '20210430') AS n_unexpected
FROM queue LEFT JOIN compared USING (chunk_id)
WHERE api_name = 'daily'
GROUP BY chunk_id
