SELECT batch_index, string_agg(ts_code, ',' ORDER BY ts_code) AS ts_codes,
       CAST(count(*) AS INTEGER) AS n_codes
FROM (SELECT ts_code, (row_number() OVER (ORDER BY ts_code) - 1) // 3 AS batch_index
      FROM listed_stocks)
GROUP BY batch_index
