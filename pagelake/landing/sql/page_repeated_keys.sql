SELECT chunk_id, ts_code, trade_date, count(DISTINCT page_offset) AS n_pages, count(*) AS n_items,
       min(page_offset) AS first_page_offset, max(page_offset) AS last_page_offset,
       count(DISTINCT "close") > 1 AS close_differs
FROM landed_bars
WHERE api_name = 'daily' AND is_last_of_endpoint AND ts_code IS NOT NULL AND trade_date IS NOT NULL
GROUP BY ALL HAVING n_pages > 1
