"""Column expressions: parsing of delivered text, measures and report formats."""
