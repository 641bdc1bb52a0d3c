WITH arrived AS (
    SELECT run_id, field_name,
           len([item FOR item IN items
                IF (item ->> (list_position(fields, field_name) - 1)) IS NOT NULL]) AS n_values
    FROM (SELECT run_id, fields, items, unnest(list_distinct(fields)) AS field_name
          FROM replies JOIN chunks USING (chunk_id) WHERE is_last)
),
selected AS (
    SELECT run_id, unnest([name FOR name IN string_split(fields, ',') IF name <> '']) AS field_name
    FROM pull_runs
    UNION
    SELECT run_id, field_name FROM arrived JOIN pull_runs USING (run_id) WHERE fields = ''
)
SELECT run_id, field_name, count(n_values) AS n_pages,
       CAST(coalesce(sum(n_values), 0) AS BIGINT) AS n_values
FROM selected LEFT JOIN arrived USING (run_id, field_name)
GROUP BY ALL
