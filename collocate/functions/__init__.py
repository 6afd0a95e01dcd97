"""Column expressions: record rules, filter vocabularies and association scores."""
