SELECT seq, source_id, location_id FROM quant_rows WHERE fetched
