"""Operators for building language-model training data on Spark: search, scoring, deduplication, mixing, tokenizing."""
