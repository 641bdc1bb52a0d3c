SELECT chunk_id,
       row_number() OVER (PARTITION BY chunk_id ORDER BY page_offset, item_index) - 1 AS position,
       ts_code, trade_date, "close", vol
FROM landed_bars
SEMI JOIN (SELECT response_id FROM trimmed_pages WHERE kept) USING (response_id)
SEMI JOIN (SELECT chunk_id FROM chunk_verdicts WHERE NOT failed) USING (chunk_id)
WHERE api_name = 'daily'
