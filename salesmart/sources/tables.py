"""The four raw extracts, read with declared types.

Source fields that the source systems type by hand (dates, amounts, flags,
names) are declared as text and parsed later by the cleaning operators, so a
bad value becomes null instead of failing the read. Ids and line numbers are
64-bit integers; ``lote`` is the landing time of the extract batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SALES = "ventas"
CUSTOMERS = "clientes"
CITIES = "ciudades"
BRANCHES = "sucursales"
SOURCE_NAMES = (SALES, CUSTOMERS, CITIES, BRANCHES)

# Declared source schemas: column name -> Spark SQL type, in extract order.
SOURCE_SCHEMAS: dict[str, dict[str, str]] = {
    SALES: {
        "nro_linea": "bigint",
        "id_cliente": "bigint",
        "fecha": "string",
        "producto": "string",
        "monto": "string",
        "ganancia": "string",
        "rentabilidad_tasa": "string",
        "sucursal_venta": "bigint",
        "lote": "timestamp",
    },
    CUSTOMERS: {
        "id": "bigint",
        "segmento": "string",
        "cliente_estrategico": "string",
        "ciudad": "bigint",
        "nro_linea": "bigint",
    },
    CITIES: {
        "id_ciudad": "bigint",
        "ciudad": "string",
        "departamento": "string",
        "region": "string",
        "nro_linea": "bigint",
    },
    BRANCHES: {
        "id_sucursal": "bigint",
        "sucursal": "string",
        "ciudad": "bigint",
        "gerente": "string",
        "nro_linea": "bigint",
    },
}

# Text columns of each source (the ones that null tokens and text repair touch).
TEXT_COLUMNS = {
    name: [c for c, t in schema.items() if t == "string"]
    for name, schema in SOURCE_SCHEMAS.items()
}


@dataclass(frozen=True)
class Sources:
    """The four raw extracts of one run."""

    sales: DataFrame
    customers: DataFrame
    cities: DataFrame
    branches: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {SALES: self.sales, CUSTOMERS: self.customers,
                CITIES: self.cities, BRANCHES: self.branches}


def conform_source(df: DataFrame, name: str) -> DataFrame:
    """Cast a raw extract to its declared schema; extra columns are kept.

    Header names are compared after stripping and lower-casing, as the
    extracts are typed by hand.
    """
    df = df.toDF(*[c.strip().lower() for c in df.columns])
    schema = SOURCE_SCHEMAS[name]
    declared = [F.col(c).cast(t).alias(c) for c, t in schema.items()]
    extra = [F.col(c) for c in df.columns if c not in schema]
    return df.select(*declared, *extra)


def read_source(spark: SparkSession, folder: str, name: str,
                fmt: str = "parquet") -> DataFrame:
    """Read one extract from ``folder`` (``<folder>/<name>.<fmt>``)."""
    path = f"{folder.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        return read_source_csv(spark, path, name)
    return conform_source(spark.read.format(fmt).load(path), name)


def read_sources(spark: SparkSession, folder: str, fmt: str = "parquet") -> Sources:
    """Read the four extracts from one folder."""
    return Sources(*(read_source(spark, folder, n, fmt) for n in SOURCE_NAMES))


def with_file_line_numbers(df: DataFrame, column: str = "nro_linea") -> DataFrame:
    """Number the rows of a headed text file read by Spark in file order.

    Spark reads a file in splits; within a split, rows keep their order, and
    ``monotonically_increasing_id`` grows with it. A small table with one row
    per (file, split) holds each split's row count and first id; running sums
    over it, ordered by file path and split start, give each split's first
    line number. That table has one row per split. Lines are numbered from 1
    across the files in path order; the header lines are not counted.
    """
    tagged = df.select("*", F.col("_metadata.file_path").alias("__file"),
                       F.col("_metadata.file_block_start").alias("__block"),
                       F.monotonically_increasing_id().alias("__id"))
    splits = tagged.groupBy("__file", "__block").agg(
        F.count(F.lit(1)).alias("__rows"), F.min("__id").alias("__first_id"))
    before = Window.orderBy("__file", "__block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("__offset", F.coalesce(F.sum("__rows").over(before), F.lit(0)))
    numbered = tagged.join(splits.drop("__rows"), ["__file", "__block"])
    line = F.col("__offset") + (F.col("__id") - F.col("__first_id")) + 1
    return numbered.withColumn(column, line).drop("__file", "__block", "__id", "__first_id",
                                                  "__offset")


def _typed(c: Column, sql_type: str) -> Column:
    """The text as ``sql_type``, or null; whole numbers may end in ``.0``."""
    if sql_type == "bigint":
        c = F.regexp_replace(c, r"^(\s*[+-]?\d+)\.0*(\s*)$", "$1$2")
    return c.try_cast(sql_type)


def read_source_csv(spark: SparkSession, path: str, name: str,
                    encoding: str = "ISO-8859-1", quoted_line_breaks: bool = False) -> DataFrame:
    """Read a headed, comma-separated extract (Latin-1 by default).

    Every field is read as text and cast to its declared type with
    ``try_cast`` (a bad id becomes null instead of failing the read). Header
    names are stripped and lower-cased. When the file has no line-number
    column, lines are numbered in file order. With ``quoted_line_breaks`` a
    quoted field may span lines; Spark then reads each file in one task, so
    deliver a large extract as several files.
    """
    raw = (spark.read.option("header", True).option("encoding", encoding)
           .option("inferSchema", False).option("escape", '"')
           .option("multiLine", quoted_line_breaks).csv(path))
    raw = raw.toDF(*[c.strip().lower() for c in raw.columns])
    if "nro_linea" not in raw.columns:
        raw = with_file_line_numbers(raw)
    schema = SOURCE_SCHEMAS[name]
    declared = [(_typed(F.col(c).cast("string"), t) if c in raw.columns else F.lit(None).cast(t)).alias(c)
                for c, t in schema.items()]
    extra = [F.col(c) for c in raw.columns if c not in schema]
    return raw.select(*declared, *extra)
