SELECT chunk_id, key AS param_key, value AS param_value,
       CASE WHEN NOT map_contains(own_params, key) THEN 'base'
            WHEN map_contains(base_params, key) THEN 'override' ELSE 'chunk' END AS origin
FROM (SELECT chunk_id, own_params, base_params, unnest(entries, recursive := true) FROM queue)
