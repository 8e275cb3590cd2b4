"""Column expressions for parsing, text, periods, seeded random values and business formulas."""
