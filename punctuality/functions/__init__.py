"""Column expressions: periods, departure classes and formatting."""
