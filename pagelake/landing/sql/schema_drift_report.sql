SELECT chunk_id, page_offset,
       coalesce(array_to_string(list_sort(list_distinct(
           [name FOR name IN fields IF name NOT IN baseline])), ','), '') AS added_fields,
       coalesce(array_to_string(list_sort(list_distinct(
           [name FOR name IN baseline IF name NOT IN fields])), ','), '') AS missing_fields,
       list_bool_or([pair[1] <> pair[2] FOR pair IN list_zip(fields, baseline, true)]) AS shifted,
       n_rows
FROM (SELECT *, first_value(fields) OVER (PARTITION BY chunk_id ORDER BY page_offset) AS baseline
      FROM replies WHERE is_last AND len(fields) > 0)
WHERE fields <> baseline
