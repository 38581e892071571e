"""Column expressions and business rule ladders used by the reports."""
