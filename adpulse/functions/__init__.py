"""Column-level helpers: exact rounding, rule classification, labels and predicates."""
