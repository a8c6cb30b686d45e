"""Column expressions for text, names, paths, dates and sizes."""
