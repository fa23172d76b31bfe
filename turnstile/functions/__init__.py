"""Column expressions and message builders shared by the operators."""
