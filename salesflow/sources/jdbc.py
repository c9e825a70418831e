"""JDBC scans: tables, queries run by the database, and the table catalog.

Connection settings are always arguments.  :func:`scan_jdbc_parallel` reads a
large table in ranges of its keys that hold equally many rows.
"""

from __future__ import annotations

import decimal

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _reader(spark: SparkSession, url: str, properties: dict | None, options: dict | None):
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in {**(properties or {}), **(options or {})}.items():
        reader = reader.option(k, v)
    return reader


def scan_jdbc_table(
    spark: SparkSession, url: str, table: str, properties: dict | None = None, **options
) -> DataFrame:
    """A database table as a DataFrame."""
    return _reader(spark, url, properties, options).option("dbtable", table).load()


#: Rows of a database table that one task reads.
ROWS_PER_TASK = 100_000
#: A table is read by this many tasks at most; each range costs the database a look into its index.
MAX_RANGES = 200


def key_ranges(
    spark: SparkSession, url: str, table: str, keys: list[str], properties: dict | None = None, rows_per_task: int = ROWS_PER_TASK, within: str = ""
) -> list[str]:
    """SQL conditions that split a table into ranges of about ``rows_per_task`` rows, each row in one of them.

    The database finds the value of the first key at every so many rows.  A single value with more rows than that is split by
    the next key.  Conditions cover all values and NULL, so rows added in the meantime are read once as well.
    """
    whole = [within] if within else []
    where = f" WHERE {within}" if within else ""
    n = scan_jdbc_query(spark, url, f"SELECT COUNT(*) AS n FROM {table}{where}", properties).first()[0]
    parts = min(-(-n // rows_per_task), MAX_RANGES)
    if parts < 2 or not keys:
        return whole
    key = quote_identifier(url, keys[0])
    known = f" WHERE {' AND '.join([*whole, f'{key} IS NOT NULL'])}"
    one = "LIMIT 1 OFFSET {0}" if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else "OFFSET {0} ROWS FETCH NEXT 1 ROWS ONLY"
    found = " UNION ALL ".join(f"SELECT k FROM (SELECT {key} AS k FROM {table}{known} ORDER BY {key} {one.format(n * i // parts)}) b{i}" for i in range(1, parts))
    values = sorted(r[0] for r in scan_jdbc_query(spark, url, found, properties).collect())
    if not values:
        return whole
    text = {v: str(v) if isinstance(v, (int, float, decimal.Decimal)) else "'" + str(v).replace("'", "''") + "'" for v in values}
    bounds = sorted(text)
    ranges = [f"({key} < {text[bounds[0]]} OR {key} IS NULL)"]
    for v, following in zip(bounds, [*bounds[1:], None], strict=True):
        below = f" AND {key} < {text[following]}" if following is not None else ""
        if values.count(v) > 1:
            ranges += [f"{key} > {text[v]}{below}", f"{key} = {text[v]}"]
        else:
            ranges.append(f"{key} >= {text[v]}{below}")
    hot = {f"{key} = {text[v]}" for v in bounds if values.count(v) > 1}
    split = []
    for condition in ranges:
        inside = " AND ".join([*whole, condition])
        split += key_ranges(spark, url, table, keys[1:], properties, rows_per_task, inside) if condition in hot else [inside]
    return split


def scan_jdbc_parallel(
    spark: SparkSession, url: str, table: str, keys: list[str], properties: dict | None = None, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """A database table, read by one task for each range of :func:`key_ranges`.  Keys are best indexed, and not long text."""
    ranges = key_ranges(spark, url, table, keys, properties, rows_per_task)
    if not ranges:
        return scan_jdbc_table(spark, url, table, properties)
    return spark.read.jdbc(url, table, predicates=ranges, properties={k: str(v) for k, v in (properties or {}).items()})


def scan_jdbc_query(spark: SparkSession, url: str, sql: str, properties: dict | None = None, **options) -> DataFrame:
    """The result of a query the database runs (so aggregates are computed there, not in Spark)."""
    return _reader(spark, url, properties, options).option("query", sql).load()


def quote_identifier(url: str, name: str) -> str:
    """Quote a column name as the database expects (MySQL and MariaDB use backticks, others double quotes).

    Spark creates tables with quoted column names, so mixed-case names must be
    quoted in hand-written queries too.
    """
    if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
        return "`" + name.replace("`", "``") + "`"
    return '"' + name.replace('"', '""') + '"'


def table_exists(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> bool:
    """True when the database can answer a zero-row query on the table."""
    try:
        scan_jdbc_query(spark, url, f"SELECT * FROM {table} WHERE 1 = 0", properties).schema
        return True
    except Exception as err:
        if sql_state(spark, err) in ABSENT_TABLE_STATES:
            return False
        raise


# SQLSTATE of a missing table: MariaDB and MySQL, PostgreSQL, Derby.
ABSENT_TABLE_STATES = {"42S02", "42P01", "42X05"}


def sql_state(spark: SparkSession, err: BaseException) -> str | None:
    """The SQLSTATE that the database gave for a failed statement, or None for any other error."""
    java = getattr(err, "java_exception", None) or getattr(err, "_origin", None)
    while java is not None:
        if is_instance_of(spark.sparkContext._gateway, java, "java.sql.SQLException"):
            return java.getSQLState()
        java = java.getCause()
    return None


# Catalog queries per database family: (query, schema column, table column).
CATALOG_QUERIES = {
    "derby": (
        "SELECT s.SCHEMANAME AS TABLE_SCHEMA, t.TABLENAME AS TABLE_NAME, t.TABLETYPE AS TABLE_TYPE "
        "FROM SYS.SYSTABLES t JOIN SYS.SYSSCHEMAS s ON t.SCHEMAID = s.SCHEMAID",
    ),
    "standard": (
        "SELECT TABLE_SCHEMA, TABLE_NAME, TABLE_TYPE FROM INFORMATION_SCHEMA.TABLES",
    ),
}


def scan_jdbc_catalog(
    spark: SparkSession, url: str, schema_name: str, properties: dict | None = None, **options
) -> DataFrame:
    """Tables of one database schema, from the database's catalog, filtered by schema name.

    MariaDB, MySQL, PostgreSQL and most others expose ``INFORMATION_SCHEMA.TABLES``;
    Derby keeps its catalog in ``SYS.SYSTABLES``.  The filter on the schema
    name is applied to the catalog scan.
    """
    family = "derby" if url.startswith("jdbc:derby:") else "standard"
    (sql,) = CATALOG_QUERIES[family]
    catalog = scan_jdbc_query(spark, url, sql, properties, **options)
    return catalog.where(F.col("TABLE_SCHEMA") == schema_name).select(
        F.col("TABLE_SCHEMA").alias("table_schema"),
        F.col("TABLE_NAME").alias("table_name"),
        F.col("TABLE_TYPE").alias("table_type"),
    )
