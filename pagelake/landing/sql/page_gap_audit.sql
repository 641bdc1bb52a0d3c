WITH covered AS (
    SELECT chunk_id, place, count(*) AS n_pages
    FROM (SELECT chunk_id, unnest(range(page_offset, page_offset + n_rows)) AS place
          FROM replies WHERE is_last)
    GROUP BY ALL
)
SELECT chunk_id, place + 1 AS first_offset,
       lead(place) OVER (PARTITION BY chunk_id ORDER BY place) - place - 1 AS n_offsets,
       'gap' AS kind
FROM covered QUALIFY n_offsets > 0
UNION ALL
SELECT chunk_id, min(place), count(*), 'overlap'
FROM (SELECT *, place - row_number() OVER (PARTITION BY chunk_id ORDER BY place) AS island
      FROM covered WHERE n_pages > 1)
GROUP BY chunk_id, island
