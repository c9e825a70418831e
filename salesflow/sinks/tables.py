"""A report table that jobs read their mark from and write to: JDBC or Parquet.

A Parquet report table is a folder of ``load=<id>`` subfolders, one per write.
Each write goes to its own subfolder in overwrite mode, so a job that reruns
after a crash with the same load id replaces its own earlier output instead of
adding a second copy: loads that can name their work (a ledger run, a stream
epoch) are written exactly once.  Readers see the rows without the ``load``
column.  A JDBC table receives such a load through a staging table, in one
transaction with a note of its id, and so takes it once as well; writes without
a load id are plain appends.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.sinks.atomic import move_once
from salesflow.sinks.jdbc import write_jdbc_append, write_jdbc_once
from salesflow.sources.jdbc import quote_identifier, scan_jdbc_parallel, scan_jdbc_query, table_exists

LOAD_COLUMN = "load"


def load_key(*parts: str) -> str:
    """A short, stable name for whatever owns a series of loads (a ledger, a stream checkpoint)."""
    return hashlib.md5("|".join(parts).encode("utf-8")).hexdigest()[:10]


@dataclass
class TableRef:
    """A table: a JDBC table when ``url`` is set, otherwise a Parquet folder at ``name``.

    An ``append_only`` table keeps the rows of every attempt of a load.  A large JDBC table is read in ranges of its
    ``keys``, if any are named.
    """

    name: str
    url: str | None = None
    properties: dict = field(default_factory=dict)
    append_only: bool = False
    keys: tuple[str, ...] = ()

    @property
    def is_jdbc(self) -> bool:
        return self.url is not None

    def _read_folder(self, spark: SparkSession, merge_schema: bool = False) -> DataFrame | None:
        try:
            return spark.read.option("mergeSchema", merge_schema).parquet(self.name)
        except AnalysisException as err:
            if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def read(self, spark: SparkSession, merge_schema: bool = True, with_load: bool = False) -> DataFrame | None:
        """The table's rows, or None when it does not exist yet.

        A Parquet table has the columns of all its loads, which may be of
        different report versions.  A table known to hold one version only can
        be read without ``merge_schema``, which saves reading all file footers.
        ``with_load`` keeps the column that names each row's load.
        """
        if self.is_jdbc:
            if not table_exists(spark, self.url, self.name, self.properties):
                return None
            return scan_jdbc_parallel(spark, self.url, self.name, list(self.keys), self.properties)
        df = self._read_folder(spark, merge_schema)
        return df if df is None or with_load else df.drop(LOAD_COLUMN)

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Write ``df`` as one load.

        With the same ``load_id`` again, a Parquet table's earlier copy is replaced, and a JDBC table stays as it is.
        """
        if self.is_jdbc:
            if load_id and not self.append_only:
                write_jdbc_once(df, self.url, self.name, load_id, self.properties)
            else:
                write_jdbc_append(df, self.url, self.name, self.properties)
            return
        lid = load_id if load_id and not self.append_only else f"a{uuid.uuid4().hex}"
        df.write.mode("overwrite").parquet(f"{self.name.rstrip('/')}/{LOAD_COLUMN}={lid}")

    def append_once(self, df: DataFrame, load_id: str) -> None:
        """Write ``df`` as one load unless a load of this id is there, even if several sessions try at once."""
        if self.is_jdbc:
            self.append(df, load_id)
            return
        attempt = f"{self.name.rstrip('/')}/.{load_id}-{uuid.uuid4().hex}"  # readers pass over hidden folders
        df.write.parquet(attempt)
        move_once(df.sparkSession, attempt, f"{self.name.rstrip('/')}/{LOAD_COLUMN}={load_id}")

    def latest(self, spark: SparkSession, column: str = "Sale_Date"):
        """The greatest non-NULL value of ``column``, or None for an absent or empty table.

        A JDBC table computes the maximum in the database and returns one row;
        a Parquet table aggregates in Spark, reading only that column.
        """
        if self.is_jdbc:
            if not table_exists(spark, self.url, self.name, self.properties):
                return None
            q = f"SELECT MAX({quote_identifier(self.url, column)}) AS last_value FROM {self.name}"
            row = scan_jdbc_query(spark, self.url, q, self.properties).first()
            value = row[0] if row else None
        else:
            df = self._read_folder(spark)
            if df is None:
                return None
            value = df.agg(F.max(column)).first()[0]
        if isinstance(value, dt.datetime):
            value = value.date()
        return value
