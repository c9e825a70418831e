"""Relational operators: dimension lookups, report enrichment, checks, duplicates,
file selection, exact sampling and row generation."""
