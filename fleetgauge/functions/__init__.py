"""Column expressions for exact arithmetic, timestamps, health scoring and display formatting."""
