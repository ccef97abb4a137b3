"""Column expressions, and the two array helpers that run inside tasks."""
