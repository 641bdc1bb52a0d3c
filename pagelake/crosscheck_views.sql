WITH
-- Queued chunks with their run's options, and their parameters laid over the run's.
queue AS (
    SELECT c.chunk_id, c.chunk_index, c.queued_at, c.params AS own_params, r.*,
           map_concat(r.base_params, c.params) AS sent,
           CASE WHEN regexp_full_match(sent['offset'], '[0-9]{1,9}')
                THEN CAST(sent['offset'] AS BIGINT) ELSE 0 END AS row_offset,
           CASE WHEN regexp_full_match(sent['limit'], '[0-9]{1,9}')
                THEN CAST(sent['limit'] AS BIGINT) END AS row_limit,
           list_sort(map_entries(sent)) AS entries
    FROM chunks c JOIN pull_runs r USING (run_id)
),
named_queue AS (
    SELECT *,
           CASE WHEN len(entries) = 0 THEN printf('part-%06d', chunk_index)
                ELSE array_to_string([
                    array_to_string([
                        coalesce(nullif(trim(regexp_replace(
                            part, '[^0-9A-Za-z._=-]+', '_', 'g'), '._'), ''), 'empty')
                        FOR part IN [entry.key, coalesce(entry.value, 'None')]], '=')
                    FOR entry IN entries], '__')
           END || '.' || file_format AS partition_name
    FROM queue
),
-- The bars that each queued chunk of daily selects.
selected_bars AS (
    SELECT q.chunk_id, q.run_id, q.chunk_index, d.*,
           row_number() OVER (PARTITION BY q.chunk_id ORDER BY d.row_id) - 1 - q.row_offset
               AS position
    FROM (
        SELECT *, unnest(coalesce(
                   list_transform(list_distinct(string_split(nullif(sent['ts_code'], ''), ',')),
                                  lambda code: '=' || code),
                   ['any'])) AS wanted,
               string_split(nullif(sent['trade_date'], ''), ',') AS dates,
               nullif(sent['start_date'], '') AS start_date,
               nullif(sent['end_date'], '') AS end_date
        FROM queue WHERE api_name = 'daily'
    ) q
    JOIN (SELECT *, unnest(['=' || ts_code, 'any']) AS wanted FROM daily) d USING (wanted)
    WHERE (q.dates IS NULL OR list_contains(q.dates, d.trade_date))
      AND (q.start_date IS NULL OR d.trade_date >= q.start_date)
      AND (q.end_date IS NULL OR d.trade_date <= q.end_date)
    QUALIFY position >= 0 AND (q.row_limit IS NULL OR position < q.row_limit)
),
progress AS (
    SELECT chunk_id, last(stage ORDER BY logged_at, entry_id) AS last_stage,
           count(DISTINCT entry_id) FILTER (stage = 'started') AS n_starts
    FROM chunk_progress GROUP BY chunk_id
),
-- Distinct responses, decoded.
replies AS (
    SELECT * EXCLUDE (doc),
           CASE WHEN code IS NOT NULL THEN doc ->> '$.msg' END AS msg,
           CASE WHEN code = 0 THEN doc ->> '$.data.fields[*]' END AS fields,
           CASE WHEN code = 0 THEN json_extract(doc, '$.data.items[*]') END AS items,
           CAST(len(items) AS INTEGER) AS n_rows,
           CASE WHEN code = 0 THEN
               CASE WHEN CAST(json_extract(doc, '$.data.has_more') AS VARCHAR) IN ('true', '1')
                    THEN true
                    WHEN CAST(json_extract(doc, '$.data.has_more') AS VARCHAR) IN ('false', '0')
                    THEN false END
           END AS has_more,
           row_number() OVER (
               PARTITION BY chunk_id, page_offset ORDER BY received_at DESC, response_id DESC
           ) = 1 AS is_last,
           row_number() OVER (
               PARTITION BY api_name, chunk_id, page_offset
               ORDER BY received_at DESC, response_id DESC
           ) = 1 AS is_last_of_endpoint
    FROM (
        SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc,
               CASE WHEN json_type(doc, '$.code') IN ('BIGINT', 'UBIGINT')
                     AND coalesce(json_type(doc, '$.msg'), 'NULL') IN ('VARCHAR', 'NULL')
                     AND coalesce(json_type(doc, '$.data'), 'NULL') IN ('OBJECT', 'NULL')
                     AND coalesce(json_type(doc, '$.data.fields'), 'NULL') IN ('ARRAY', 'NULL')
                     AND coalesce(json_type(doc, '$.data.items'), 'NULL') IN ('ARRAY', 'NULL')
                     AND list_has_all(['VARCHAR'], json_type(doc, '$.data.fields[*]'))
                     AND list_has_all(['ARRAY'], json_type(doc, '$.data.items[*]'))
                    THEN TRY_CAST(doc ->> '$.code' AS INTEGER) END AS code
        FROM responses
    )
),
-- Each page's last response, and whether it lies at or before the end of its chunk's data.
trimmed_pages AS (
    SELECT *, coalesce(page_offset = end_offset, false) AS is_end,
           coalesce(page_offset <= end_offset, true) AS kept
    FROM (
        SELECT *, min(page_offset) FILTER (NOT has_more OR n_rows = 0 AND rows_before = 0)
                      OVER (PARTITION BY chunk_id) AS end_offset
        FROM (
            SELECT *, lag(n_rows) OVER (PARTITION BY chunk_id ORDER BY page_offset) AS rows_before
            FROM replies WHERE is_last
        )
    )
),
chunk_verdicts AS (
    SELECT chunk_id, bool_or(code IS DISTINCT FROM 0) AS failed,
           CAST(coalesce(sum(n_rows), 0) AS BIGINT) AS n_rows
    FROM trimmed_pages WHERE kept GROUP BY chunk_id
),
-- One row per item, with its cells as text and as numbers, in the order of its page's fields.
reply_items AS (
    SELECT *, item ->> '$[*]' AS texts,
           [CASE WHEN regexp_full_match(cell, '-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(cell AS DOUBLE) END FOR cell IN texts] AS numbers
    FROM (
        SELECT * EXCLUDE (body, items), unnest(items) AS item,
               CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS item_index
        FROM replies
    )
),
landed_bars AS (
    SELECT *, texts[list_position(fields, 'ts_code')] AS ts_code,
           texts[list_position(fields, 'trade_date')] AS trade_date,
           numbers[list_position(fields, 'open')] AS "open",
           numbers[list_position(fields, 'high')] AS high,
           numbers[list_position(fields, 'low')] AS low,
           numbers[list_position(fields, 'close')] AS "close",
           numbers[list_position(fields, 'vol')] AS vol
    FROM reply_items
),
listed_stocks AS (
    SELECT *, CASE WHEN regexp_full_match(list_date, '[0-9]{8}') AND list_date >= '0001'
                   THEN CAST(try_strptime(list_date, '%Y%m%d') AS DATE) END AS listed_on
    FROM stock_basic WHERE list_status = 'L' AND ts_code <> '' AND NOT contains(ts_code, ',')
),
dated_members AS (
    SELECT *, CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) AS day
    FROM index_weight
    WHERE index_code IS NOT NULL AND regexp_full_match(trade_date, '[0-9]{8}')
      AND trade_date >= '0001' AND day IS NOT NULL
),
-- Distinct calls, each with the page cap that its reply would show if it had no limit.
calls AS (
    SELECT DISTINCT *, epoch_us(sent_at) AS micros,
           CAST(CASE WHEN has_more OR has_more IS NULL AND n_rows > 0 AND n_rows % 1000 = 0
                     THEN coalesce(n_rows, 0) ELSE 0 END AS BIGINT) AS cap
    FROM request_log
),
stored_limits AS (
    SELECT * FROM api_limits
    QUALIFY row_number() OVER (PARTITION BY account_id, api_name ORDER BY line_id) = 1
)
