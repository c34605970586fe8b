"""Column expressions for timestamps, JSON and text."""
