SELECT output_dir, partition_name, count(DISTINCT (api_name, fields, entries)) AS n_requests,
       count(*) AS n_chunks, min(chunk_id) AS first_chunk_id
FROM named_queue GROUP BY ALL HAVING n_requests > 1
