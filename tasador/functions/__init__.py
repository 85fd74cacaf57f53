"""Column expressions: integer conversions, band arithmetic and labels."""
