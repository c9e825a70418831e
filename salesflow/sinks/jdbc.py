"""JDBC writes: append, replace rows keeping the definition, create once.

Each executor writes its own partitions over its own connection; ``batchsize``
and ``numPartitions`` pass through ``options`` to bound the statement batch
and the number of concurrent connections.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesflow.sources.jdbc import quote_identifier, scan_jdbc_query, sql_state, table_exists

log = logging.getLogger(__name__)


def _writer(df: DataFrame, url: str, table: str, properties: dict | None, options: dict | None):
    w = df.write.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in {**(properties or {}), **(options or {})}.items():
        w = w.option(k, v)
    return w


def write_jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None, **options) -> None:
    """Append rows, creating the table if it is absent."""
    _writer(df, url, table, properties, options).mode("append").save()


def write_jdbc_overwrite(df: DataFrame, url: str, table: str, properties: dict | None = None, **options) -> None:
    """Replace a table's rows with ``df``, keeping its definition (TRUNCATE, not DROP and CREATE).

    With zero rows in ``df`` the table is left existing and empty.
    """
    _writer(df, url, table, properties, options).mode("overwrite").option("truncate", True).save()


def write_jdbc_create(
    df: DataFrame, url: str, table: str, mode: str = "errorifexists", properties: dict | None = None, **options
) -> None:
    """Write only to a new table.  ``errorifexists`` raises on an existing table; ``ignore`` does nothing."""
    if mode not in ("errorifexists", "error", "ignore"):
        raise ValueError(f"create-once mode must be errorifexists or ignore, not {mode!r}")
    _writer(df, url, table, properties, options).mode(mode).save()


def in_transaction(spark: SparkSession, url: str, properties: dict | None, work: Callable) -> None:
    """Call ``work(execute)`` on one connection of this process; what it executes takes effect as a whole or not at all."""
    jvm = spark._jvm
    settings = jvm.PythonUtils.toScalaMap({**(properties or {}), "url": url, "dbtable": "none"})
    options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(settings)
    connection = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).createConnectionFactory(options).apply(-1)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        try:
            work(statement.executeUpdate)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
    finally:
        connection.close()


def _create_if_absent(spark: SparkSession, url: str, table: str, properties: dict | None, create: Callable[[], None]) -> None:
    """Create a table; another session may do so at the same moment."""
    if table_exists(spark, url, table, properties):
        return
    try:
        create()
    except Exception:
        if not table_exists(spark, url, table, properties):
            raise


#: SQLSTATEs of a key that is there already: the standard's class, as MariaDB, PostgreSQL and Derby report it.
TAKEN_KEY_STATES = {"23000", "23505"}


def write_jdbc_once(df: DataFrame, url: str, table: str, load_id: str, properties: dict | None = None, **options) -> bool:
    """Append rows as the load ``load_id``, once, however often and by however many sessions that is tried.

    All tasks write to a new staging table first.  Then the database itself moves its rows over, in one transaction with
    the load's entry in ``<table>_loads``.  So a write that breaks off leaves no row in the table, and a load that is
    entered already is left alone; returns whether the rows were moved.  A broken write's staging table
    (``<table>_part_...``) stays until you drop it.
    """
    spark = df.sparkSession
    loads, staging = f"{table}_loads", f"{table}_part_{uuid.uuid4().hex[:12]}"
    entry = load_id.replace("'", "''")
    create = f"CREATE TABLE {loads} (load_id VARCHAR(200) NOT NULL PRIMARY KEY)"
    _create_if_absent(spark, url, loads, properties, lambda: in_transaction(spark, url, properties, lambda execute: execute(create)))
    if scan_jdbc_query(spark, url, f"SELECT load_id FROM {loads} WHERE load_id = '{entry}'", properties).count():
        return False
    _create_if_absent(spark, url, table, properties, lambda: write_jdbc_append(spark.createDataFrame([], df.schema), url, table, properties))
    sent = Observation()
    write_jdbc_append(df.observe(sent, F.count(F.lit(1)).alias("n")), url, staging, properties, **options)
    staged = scan_jdbc_query(spark, url, f"SELECT COUNT(*) AS n FROM {staging}", properties).first()[0]
    if staged != sent.get["n"]:  # a task that was tried again may have left its rows twice
        raise PySparkException(f"{staging} holds {staged} rows instead of {sent.get['n']}; repeat the load")
    columns = ", ".join(quote_identifier(url, c) for c in df.columns)

    def move(execute: Callable) -> None:
        execute(f"INSERT INTO {loads} VALUES ('{entry}')")
        execute(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}")

    try:
        in_transaction(spark, url, properties, move)
        moved = True
    except Exception as err:
        if sql_state(spark, err) not in TAKEN_KEY_STATES:
            raise
        moved = False
    in_transaction(spark, url, properties, lambda execute: execute(f"DROP TABLE {staging}"))
    return moved
