WITH asked AS (
    SELECT chunk_id, unnest(list_distinct(string_split(sent['ts_code'], ','))) AS ts_code,
           [try_strptime(bound, '%Y%m%d') FOR bound IN [sent['start_date'], sent['end_date']]
            IF regexp_full_match(bound, '[0-9]{8}') AND bound >= '0001']::DATE[] AS bounds,
           bounds[1] AS first_day, bounds[2] AS last_day
    FROM queue
    WHERE api_name = 'daily' AND concat(sent['offset'], sent['limit'], sent['trade_date']) = ''
),
ranges AS (FROM asked WHERE ts_code <> '' AND first_day <= last_day),
-- A merged range starts on a day whose eve no range covers.
starts AS (
    SELECT DISTINCT ts_code, first_day AS start_day FROM ranges r
    WHERE NOT EXISTS (FROM ranges other WHERE other.ts_code = r.ts_code
                      AND r.first_day - 1 BETWEEN other.first_day AND other.last_day)
)
SELECT r.ts_code, strftime(start_day, '%Y%m%d') AS start_date,
       strftime(max(last_day), '%Y%m%d') AS end_date, count(*) AS n_requests,
       CAST(sum(last_day - first_day + 1) - (max(last_day) - start_day + 1) AS BIGINT)
           AS n_days_saved
FROM ranges r ASOF JOIN starts s ON r.ts_code = s.ts_code AND r.first_day >= s.start_day
GROUP BY r.ts_code, start_day
