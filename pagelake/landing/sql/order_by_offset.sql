SELECT run_id,
       row_number() OVER (PARTITION BY run_id
                          ORDER BY chunk_index, page_offset, chunk_id, item_index) - 1 AS position,
       chunk_index, page_offset + item_index AS source_offset, ts_code, trade_date
FROM landed_bars JOIN chunks USING (chunk_id)
WHERE api_name = 'daily' AND is_last_of_endpoint
