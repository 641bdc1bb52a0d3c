SELECT chunk_id, partition_name FROM named_queue
