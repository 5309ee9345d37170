"""Column expressions: field rules, normalised codes, event times and messages."""
