SELECT chunk_id, page_offset, item_index, ts_code, day AS trade_date,
       "open", high, low, "close", vol,
       CASE WHEN len(texts) <> len(fields) THEN 'ragged'
            WHEN coalesce(ts_code, '') = '' THEN 'no_code'
            WHEN day IS NULL THEN 'bad_date'
            WHEN list_bool_or([texts[list_position(fields, name)] IS NOT NULL
                                   AND numbers[list_position(fields, name)] IS NULL
                               FOR name IN ['open', 'high', 'low', 'close', 'vol']])
            THEN 'bad_number' ELSE 'ok' END AS verdict
FROM (SELECT *, CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') AND trade_date >= '0001'
                     THEN CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) END AS day
      FROM landed_bars WHERE api_name = 'daily' AND is_last_of_endpoint)
