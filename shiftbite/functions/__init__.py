"""Column expressions for parsing manually entered values and applying calendar rules."""
