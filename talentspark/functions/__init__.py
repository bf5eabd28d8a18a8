"""Column expressions and fixed word lists shared by the operators."""
