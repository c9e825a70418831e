"""Compare a DataFrame with the result of a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

TABLES = [
    "codes",
    "products",
    "employees",
    "iso_subdivisions",
    "sale_records",
    "sale_archive",
    "landed_files",
    "file_ledger",
    "later_files",
    "later_records",
    "airport_lines",
    "airport_messages",
    "book_responses",
]


def duckdb_rows(root: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{root}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    types = [r[1] for r in con.execute(f"DESCRIBE {sql}").fetchall()]
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    duckdb_rows.last_types = types
    return cols, rel.fetchall()


# DuckDB column types and the Spark types that hold the same values.
SPARK_TYPE_OF = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "BLOB": "binary",
    "VARCHAR[]": "array<string>",
}


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalise(rows, drop: set[int] = frozenset()):
    out = [tuple(_norm(v) for i, v in enumerate(r) if i not in drop) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(df, sql: str, root: str, ignore: tuple[str, ...] = ()):
    """The DataFrame equals the DuckDB statement as a multiset, with the same column names."""
    cols, expected = duckdb_rows(root, sql)
    assert df.columns == cols, (df.columns, cols)
    want_types = [SPARK_TYPE_OF.get(t, t) for t in duckdb_rows.last_types]
    got_types = [f.dataType.simpleString() for f in df.schema.fields]
    assert got_types == want_types, list(zip(cols, got_types, want_types))
    drop = {i for i, c in enumerate(cols) if c in ignore}
    got = normalise([tuple(r) for r in df.collect()], drop)
    want = normalise(expected, drop)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), (a, b)


def _close(x, y):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    return x == y
