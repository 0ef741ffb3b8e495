"""Column expressions: calendar fields, cyclical encodings, scaling, rounding."""
