"""Column expressions: hashing, distributions, text, dates, numbers and vectors."""
