WITH checked AS (
    SELECT *, [entry.key FOR entry IN entries
               IF regexp_full_match(entry.value, '[0-9]{8}') AND entry.value >= '0001'
                  AND try_strptime(entry.value, '%Y%m%d') IS NOT NULL] AS dated,
           [entry.key FOR entry IN entries
            IF regexp_full_match(entry.value, '[0-9]{1,9}')] AS counted,
           [entry.key FOR entry IN entries IF entry.value <> ''] AS filled
    FROM queue
),
findings AS (
    SELECT chunk_id, unnest([
        if(file_format NOT IN ('csv', 'parquet'), 'bad_format', NULL),
        if(list_has_any(map_keys(sent), ['api_name', 'fields', 'auto_paging', 'concurrent',
            'max_pages', 'limit_per_request', 'detect_limit', 'return_type']),
           'option_as_param', NULL),
        if(list_has_all(counted, list_intersect(filled, ['offset', 'limit'])), NULL, 'bad_number'),
        if(list_has_all(dated, list_intersect(filled, ['start_date', 'end_date', 'trade_date'])),
           NULL, 'bad_date'),
        if(list_has_all(dated, ['start_date', 'end_date'])
               AND sent['start_date'] > sent['end_date'],
           'reversed_range', NULL)]) AS problem, run_id
    FROM checked
)
FROM findings WHERE problem IS NOT NULL
UNION ALL
SELECT chunk_id, 'no_run', run_id FROM chunks ANTI JOIN pull_runs USING (run_id)
