"""Column expressions for text, labels, hashing, model annotations, vectors, metrics and JSON."""
