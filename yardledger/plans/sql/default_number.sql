SELECT model, seq, field, number FROM field_values WHERE kind = 'number'
