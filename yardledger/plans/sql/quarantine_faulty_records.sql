SELECT source_table, seq, source_id, fault AS reason, coalesce(bad_field, long_field) AS field, raw
FROM decoded_rows WHERE fault IS NOT NULL
