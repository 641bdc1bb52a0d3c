WITH cells AS (
    SELECT api_name, chunk_id, field_name,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT') AND TRY_CAST(text AS BIGINT) IS NOT NULL
                THEN 'bigint'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'double'
                WHEN kind = 'BOOLEAN' THEN 'boolean' ELSE 'string' END AS cell_type
    FROM (SELECT api_name, chunk_id, field_name, texts[list_position(fields, field_name)] AS text,
                 json_type(item, '$[*]')[list_position(fields, field_name)] AS kind
          FROM (SELECT *, unnest(list_distinct(fields)) AS field_name FROM reply_items))
    WHERE text IS NOT NULL
),
typed AS (
    SELECT api_name, field_name, chunk_id, count(*) AS n_values,
           CASE WHEN bool_and(cell_type = 'bigint') THEN 'bigint'
                WHEN bool_and(cell_type IN ('bigint', 'double')) THEN 'double'
                WHEN bool_and(cell_type = 'boolean') THEN 'boolean' ELSE 'string' END AS type
    FROM cells GROUP BY GROUPING SETS ((api_name, field_name), (api_name, field_name, chunk_id))
)
SELECT api_name, field_name, coalesce(whole.type, 'string') AS inferred_type,
       coalesce(whole.n_values, 0) AS n_values,
       count(*) FILTER (own.type <> whole.type) AS n_chunks_differing
FROM (SELECT DISTINCT api_name, unnest(fields) AS field_name FROM replies)
LEFT JOIN (FROM typed WHERE chunk_id IS NULL) whole USING (api_name, field_name)
LEFT JOIN (FROM typed WHERE chunk_id IS NOT NULL) own USING (api_name, field_name)
GROUP BY ALL
