SELECT response_id, code, msg,
       if(code = 0, coalesce(array_to_string(fields, ','), ''), NULL) AS field_names,
       n_rows, has_more
FROM replies
