SELECT model, seq, field, target_id, label FROM field_values WHERE kind = 'pair'
