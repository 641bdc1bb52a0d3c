SELECT chunk_id, ts_code, count(*) AS n_mentions, coalesce(n_bars, 0) AS n_rows
FROM (SELECT chunk_id, unnest(string_split(sent['ts_code'], ',')) AS ts_code
      FROM queue WHERE api_name = 'daily')
LEFT JOIN (SELECT ts_code, count(*) AS n_bars FROM daily GROUP BY ts_code) USING (ts_code)
WHERE ts_code <> ''
GROUP BY ALL
