"""Reading the named tables of a data folder, and the four sales dimensions.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
The dimensions (products, employees, codes, ISO subdivisions) are projected to
the columns the joins use before anything else, so a cache or a broadcast carries
only what is needed.  Codes are resolved to names on the dimensions themselves,
once, so that a sales line needs one join for each dimension, not one for each code.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.codes import parent_code
from salesflow.schemas import TABLE_SCHEMAS
from salesflow.sources.jdbc import scan_jdbc_parallel, scan_jdbc_table

# A dimension is broadcast to the executors only when it has at most this many
# rows and about this many bytes of values; a larger one is joined by shuffle.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one named Parquet table of a data folder (any Hadoop URI).

    Known tables are read with their declared schema, which spares the scan
    a schema-inference pass over file footers.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def _value_bytes(df: DataFrame) -> Column:
    """Bytes of one row's values as text, plus eight per column: an upper-bound style size estimate."""
    widths = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns]
    return sum(widths, F.lit(8 * len(df.columns)))


def fit_for_broadcast(
    tables: dict[str, DataFrame], max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES
) -> dict[str, bool]:
    """Which tables are proven small: at most ``max_rows`` rows and ``max_bytes`` of values.

    All tables are measured in one job; each task sends one count and one sum.
    """
    parts = [
        df.agg(
            F.lit(name).alias("name"),
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum(_value_bytes(df)), F.lit(0)).cast("bigint").alias("bytes"),
        )
        for name, df in tables.items()
    ]
    rows = reduce(DataFrame.unionByName, parts).collect()
    return {r["name"]: r["n"] <= max_rows and r["bytes"] <= max_bytes for r in rows}


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if its rows and bytes are proven within the limits."""
    return F.broadcast(df) if fit_for_broadcast({"t": df}, max_rows, max_bytes)["t"] else df


# Number of salts spreading one key's rows over tasks when the other side is too large to broadcast.
SALTS = 32


def join_keyed(df: DataFrame, side: DataFrame, key: Column, side_key: str, small: bool, how: str = "left") -> DataFrame:
    """Join ``df`` to ``side`` where ``key`` equals the column ``side_key``, which is dropped.

    A ``small`` side is broadcast.  Otherwise each row of ``df`` gets a salt from a
    hash of its own values (a retried task sends it to the same place) and ``side``
    is replicated once per salt, so a key that holds a third of the rows, or a NULL
    key, is split ``SALTS`` ways instead of landing in one task.
    """
    if small:
        return df.join(F.broadcast(side), key == F.col(side_key), how).drop(side_key)
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(SALTS)))
    copies = side.withColumn("__copy", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)).cast("array<bigint>")))
    match = (key == F.col(side_key)) & (F.col("__salt") == F.col("__copy"))
    return salted.join(copies, match, how).drop(side_key, "__salt", "__copy")


@dataclass
class Dimensions:
    """The lookup tables of the sales report, with codes resolved to names.

    ``regional_employees`` holds an employee once for each ISO subdivision of
    their region.  ``broadcast`` records, per table, whether its size was checked
    to be small enough to ship to every executor, so the sales side of each join
    is never shuffled.
    """

    products: DataFrame
    employees: DataFrame
    regional_employees: DataFrame
    codes: DataFrame
    iso: DataFrame
    broadcast: dict

    def unpersist(self) -> None:
        for name in ("products", "employees", "regional_employees", "codes", "iso"):
            getattr(self, name).unpersist()

    def join(self, df: DataFrame, name: str, key: str) -> DataFrame:
        """The rows of ``df`` whose ``key`` the dimension holds, with the dimension's columns."""
        side = getattr(self, name).withColumnRenamed(key, "__key")
        return join_keyed(df, side, F.col(key), "__key", self.broadcast[name], "inner")


def add_code_name(df: DataFrame, codes: DataFrame, small: bool, key: Column, name: str) -> DataFrame:
    """Add the name that the code table gives for ``key`` as column ``name``, NULL when absent."""
    names = codes.select(F.col("Code").alias("__code"), F.col("CDNM").alias(name))
    return join_keyed(df, names, key, "__code", small)


def add_product_names(products: DataFrame, codes: DataFrame, small: bool) -> DataFrame:
    """Add the names of each product's category, subcategory, manufacturer and vendor."""
    keys = {
        "Product_Category": parent_code("Prod_Cat_ID"),
        "Product_Subcategory": F.col("Prod_Cat_ID"),
        "Manufacturer": F.col("Manufacturer_ID"),
        "Vendor": F.col("Vendor_ID"),
    }
    for name, key in keys.items():
        products = add_code_name(products, codes, small, key, name)
    return products


def add_branch_names(employees: DataFrame, codes: DataFrame, small: bool) -> DataFrame:
    """Add the names of each employee's branch and region."""
    employees = add_code_name(employees, codes, small, F.col("Branch_CD"), "Sales_Branch")
    return add_code_name(employees, codes, small, parent_code("Branch_CD"), "Sales_Region")


def add_iso_code(employees: DataFrame, iso: DataFrame, small: bool) -> DataFrame:
    """Add the ISO subdivision of each employee's region; one row per matching subdivision."""
    return join_keyed(employees, iso, parent_code("Branch_CD"), "iso_region_code", small)


def project_dimensions(
    products: DataFrame,
    employees: DataFrame,
    codes: DataFrame,
    iso: DataFrame,
    cache: bool = False,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> Dimensions:
    """Project the dimensions to their join columns, resolve their codes, and decide which to broadcast.

    Products may hold copies of one row; they are collapsed so the product join
    cannot add sales rows.  Codes and employees are keyed.  ISO rows are kept
    as they are: a region may have several, and each match is a report row.
    """

    def ready(df: DataFrame) -> DataFrame:
        return df.cache() if cache else df

    lookups = {
        "codes": ready(codes.select("Code", "CDNM")),
        "iso": ready(
            iso.select(F.col("code").alias("iso_region_code"), F.col("iso_code").alias("ISO_Code")).where(
                F.col("iso_region_code").isNotNull()
            )
        ),
    }
    small = fit_for_broadcast(lookups, max_broadcast_rows)
    prod = products.select("Product_ID", "Prod_Cat_ID", "Manufacturer_ID", "Vendor_ID").dropDuplicates(
        ["Product_ID"]
    )
    emp = employees.select(
        F.col("Employee_ID").cast("bigint").alias("Employee_ID"), "Employee_NM", "Branch_CD"
    ).dropDuplicates(["Employee_ID"])
    people = ready(add_branch_names(emp, lookups["codes"], small["codes"]))
    keyed = {
        "products": ready(add_product_names(prod, lookups["codes"], small["codes"])),
        "employees": people,
        "regional_employees": ready(add_iso_code(people, lookups["iso"], small["iso"])),
    }
    return Dimensions(broadcast=small | fit_for_broadcast(keyed, max_broadcast_rows), **lookups, **keyed)


def load_dimensions(
    spark: SparkSession,
    root: str,
    cache: bool = False,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> Dimensions:
    """Read the four dimension tables of a data folder once, resolve their codes and size-check them.

    With ``cache`` the projected tables are cached (and the size check
    materialises the cache), as a long-running stream that reuses them for
    every micro-batch wants.
    """
    return project_dimensions(
        read_table(spark, root, "products"),
        read_table(spark, root, "employees"),
        read_table(spark, root, "codes"),
        read_table(spark, root, "iso_subdivisions"),
        cache=cache,
        max_broadcast_rows=max_broadcast_rows,
    )


def database_dimensions(spark: SparkSession, url: str, properties: dict | None = None, iso: str | None = None) -> Dimensions:
    """The dimensions kept as database tables ``products``, ``employees``, ``codes`` and, if named, ``iso``.

    They are cached, so the database is read once; large employee tables are read by several tasks.  ``properties`` are
    Spark's JDBC options, such as the login.
    """
    employees = scan_jdbc_parallel(spark, url, "employees", ["Employee_ID"], properties)
    products, codes = (scan_jdbc_table(spark, url, t, properties) for t in ("products", "codes"))
    empty = spark.createDataFrame([], TABLE_SCHEMAS["iso_subdivisions"])
    return project_dimensions(products, employees, codes, scan_jdbc_table(spark, url, iso, properties) if iso else empty, cache=True)


# Dimensions already read, checked and cached, per Spark application and data folder.
_SHARED: dict[tuple[str, str], Dimensions] = {}


def shared_dimensions(spark: SparkSession, root: str) -> Dimensions:
    """The dimensions of a data folder, read, size-checked and cached once per Spark application.

    Jobs run one after another in one application reuse them instead of
    reading and measuring the same small tables again.  Call
    :func:`refresh_dimensions` after the dimension tables change.
    """
    key = (spark.sparkContext.applicationId, root)
    dims = _SHARED.get(key)
    if dims is None:
        dims = load_dimensions(spark, root, cache=True)
        _SHARED[key] = dims
    return dims


def refresh_dimensions(spark: SparkSession, root: str | None = None) -> None:
    """Forget (and uncache) the shared dimensions of one data folder, or of all folders."""
    app = spark.sparkContext.applicationId
    for key in [k for k in _SHARED if k[0] == app and (root is None or k[1] == root)]:
        _SHARED.pop(key).unpersist()
