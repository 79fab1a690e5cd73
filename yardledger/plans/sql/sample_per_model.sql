SELECT model, source_id, seq, raw FROM parsed_rows WHERE source_id IS NOT NULL
QUALIFY dense_rank() OVER (PARTITION BY model ORDER BY source_id) <= 2
    AND seq = max(seq) OVER (PARTITION BY model, source_id)
