"""Column expressions for timestamps, amounts, text and coordinates."""
