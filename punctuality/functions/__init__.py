"""Column expressions: flight codes, leg predicates, CSV fields, clock times."""
