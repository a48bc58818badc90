"""Column expressions for page fields, tokens, stems and bags of words."""
