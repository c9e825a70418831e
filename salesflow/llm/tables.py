"""Reading corpus tables and keeping interim results where every executor can read them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from salesflow.llm.textarrays import slices
from salesflow.session import work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an interim result under the session's checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs only its running tasks.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_size(df: DataFrame, column: str = "text") -> int:
    """The bytes of a text column, which decides over how many groups a job spreads its work."""
    return int((df.agg(F.sum(F.octet_length(column))).first()[0] or 0))


def annotated(
    df: DataFrame, measure: Callable[[pa.RecordBatch], dict], schema: str, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add the columns that ``measure`` finds for record batches to each row.

    ``keep`` names the columns that stay (all by default); one whose name ``schema`` uses is replaced.
    """
    fields = StructType.fromDDL(schema)
    new = {f.name.lower() for f in fields}
    types = {f.name: to_arrow_type(f.dataType) for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = measure(batch)
            columns = [batch.column(c) for c in kept] + [pa.array(found[f.name], types[f.name]) for f in fields]
            yield pa.record_batch(columns, names=[*kept, *fields.names])

    return df.mapInArrow(run, StructType([*(df.schema[c] for c in kept), *fields]))


def filtered(df: DataFrame, test: Callable[[pa.RecordBatch], np.ndarray], text: str = "text") -> DataFrame:
    """The rows for which ``test`` holds, with all their columns as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield batch.filter(pa.array(test(batch)))

    return df.mapInArrow(run, df.schema)


def without(df: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose key is not among ``keys`` (one column of the same name); rows without a key stay.

    The keys are written out first, so that Spark knows their size when it chooses the join.
    """
    return df.join(stored(keys.distinct(), "dropped"), keys.columns, "left_anti")
