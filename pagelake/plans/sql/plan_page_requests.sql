WITH sized AS (
    SELECT *, coalesce(limit_per_request, 5000) AS size FROM queue
    WHERE auto_paging AND concurrent AND size > 0
)
SELECT chunk_id, CAST(page AS INTEGER) AS page_index, row_offset + page * size AS page_offset,
       least(size, row_limit - page * size) AS page_limit
FROM (SELECT chunk_id, row_offset, row_limit, size,
             unnest(range(coalesce(max_pages, (row_limit + size - 1) // size, 1000))) AS page
      FROM sized)
WHERE page_limit > 0
