SELECT response_id, item_index,
       texts[list_position(fields, 'ts_code')] AS ts_code,
       texts[list_position(fields, 'name')] AS name,
       texts[list_position(fields, 'industry')] AS industry,
       texts[list_position(fields, 'area')] AS area,
       texts[list_position(fields, 'list_status')] AS list_status,
       CASE WHEN regexp_full_match(date_text, '[0-9]{8}') AND date_text >= '0001'
            THEN CAST(try_strptime(date_text, '%Y%m%d') AS DATE) END AS list_date
FROM (SELECT *, texts[list_position(fields, 'list_date')] AS date_text
      FROM reply_items WHERE api_name = 'stock_basic')
