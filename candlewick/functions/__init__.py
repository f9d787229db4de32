"""Column expressions: indicators, parsing and result formatting."""
