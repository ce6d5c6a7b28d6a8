"""Column expressions for strings, dates, text, targets, vectors and reproducible random numbers."""
