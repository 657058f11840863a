"""Column expressions and NumPy helpers that run on executors."""
