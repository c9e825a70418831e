"""Jobs composed from the operators: each reads a data folder and returns a DataFrame.

Every job function takes ``(spark, root)``, where ``root`` is a folder holding
one Parquet dataset per table, and returns the job's result as a DataFrame.
Jobs that must write before they can answer (exports, loads, streams) write
under the session's checkpoint directory and return what they read back.
"""
