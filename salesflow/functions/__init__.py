"""Column functions: dates, codes, money, JSON and Protobuf encodings, repeatable draws.

Each takes and returns ``Column`` objects built from Spark's own functions, so
they stay inside whole-stage code generation.
"""
