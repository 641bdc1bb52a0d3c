WITH RECURSIVE ranges(index_code, first_day, last_day, depth, days) AS (
    SELECT index_code, min(day), max(day), 0, list(day) FROM dated_members GROUP BY index_code
    UNION ALL
    SELECT index_code, half[1], half[2], depth + 1,
           [day FOR day IN days IF day BETWEEN half[1] AND half[2]]
    FROM (SELECT *, unnest([[first_day, middle - 1], [middle, last_day]]) AS half
          FROM (SELECT *, first_day + ceil((last_day - first_day + 1) / 2)::INTEGER AS middle
                FROM ranges WHERE len(days) > 40 AND first_day < last_day))
)
SELECT index_code, strftime(first_day, '%Y%m%d') AS start_date,
       strftime(last_day, '%Y%m%d') AS end_date, depth, len(days) AS n_rows,
       len(days) > 40 AS needs_paging
FROM ranges WHERE len(days) <= 40 OR first_day = last_day
