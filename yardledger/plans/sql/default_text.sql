SELECT model, seq, field, text FROM field_values WHERE kind = 'text'
