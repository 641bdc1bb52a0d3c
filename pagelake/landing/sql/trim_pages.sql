SELECT chunk_id, page_offset, n_rows, is_end, kept FROM trimmed_pages
