SELECT model, seq, field, moment FROM field_values WHERE kind = 'date'
