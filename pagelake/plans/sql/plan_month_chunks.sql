WITH days AS (
    SELECT ts_code, unnest(generate_series(greatest(listed_on, DATE '2020-01-01'),
                                           DATE '2021-03-31', INTERVAL 1 DAY)) AS day
    FROM listed_stocks
)
SELECT row_number() OVER (ORDER BY ts_code, min(day)) - 1 AS chunk_index, ts_code,
       strftime(min(day), '%Y%m%d') AS start_date, strftime(max(day), '%Y%m%d') AS end_date
FROM days GROUP BY ts_code, date_trunc('month', day)
