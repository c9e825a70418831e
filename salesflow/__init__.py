"""salesflow: batch and streaming sales analytics on Spark.

Sales lines are enriched from product, employee and code dimensions, costed,
summarised and loaded into a report table incrementally (by high-water mark,
by file ledger, or with Structured Streaming).  Connector jobs move data
between JSON, CSV, JDBC databases and message topics, and a generator grows a
small sales table into a large, repeatable synthetic one.

Every transform is a function from DataFrame to DataFrame (or Column to
Column) that runs no action, so batch jobs and streaming micro-batches share
the same code.
"""

__version__ = "0.1.0"
