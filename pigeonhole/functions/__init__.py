"""Column expressions that operate on a single ticket, text or XML document."""
