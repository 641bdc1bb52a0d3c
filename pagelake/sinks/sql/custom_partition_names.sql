SELECT chunk_id, run_id,
       printf('%s-%04d.csv',
              coalesce(nullif(regexp_replace(sent['index_code'], '[^0-9A-Za-z]', '', 'g'), ''),
                       'all'),
              chunk_index) AS partition_name,
       n_rows
FROM queue JOIN chunk_verdicts USING (chunk_id)
WHERE api_name = 'index_weight' AND NOT failed
