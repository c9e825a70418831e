"""Sinks: JDBC tables in each save mode, CSV datasets, daily chunk files, the file ledger."""
