"""Cleaning of the four extracts into typed, deduplicated tables.

"First" always means the smallest ``nro_linea``. Deduplication is a grouped
``min(struct(nro_linea, ...))``: a hash aggregate with map-side combining, so
a key that holds a large share of the rows is reduced in every task before
the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.parse import parse_day_first_date, parse_flag, parse_number
from salesmart.functions.text import (apply_known_fixes, plain_spelling, prepare_text,
                                      repair_columns, strip_edge_space)
from salesmart.sources.tables import (BRANCHES, CITIES, CUSTOMERS, SALES,
                                      SOURCE_SCHEMAS, TEXT_COLUMNS)

# The seven source fields of a sale; lines equal in all of them are repeats.
SALE_FIELDS = ("id_cliente", "fecha", "producto", "monto", "ganancia",
               "rentabilidad_tasa", "sucursal_venta")
DIMENSION_KEYS = {CUSTOMERS: "id", CITIES: "id_ciudad", BRANCHES: "id_sucursal"}

REASON_DUPLICATE = "duplicate"
REASON_MISSING_CUSTOMER = "missing_customer"
REASON_MISSING_DATE = "missing_date"
REASON_MISSING_AMOUNT = "missing_amount"


def first_per_key(df: DataFrame, keys: list[str], order: str = "nro_linea") -> DataFrame:
    """Keep the row with the smallest ``order`` per key; null keys form one key.

    Each other column is taken with ``min_by(column, order)``; with only
    fixed-width columns besides the keys this is a hash aggregate.
    """
    rest = [c for c in df.columns if c not in keys and c != order]
    aggs = [F.min(order).alias(order)] + [F.min_by(c, order).alias(c) for c in rest]
    return df.groupBy(*keys).agg(*aggs).select(*df.columns)


def typed_sales(prepared: DataFrame) -> DataFrame:
    return prepared.select(
        F.col("nro_linea").alias("line_no"),
        F.col("lote").alias("loaded_at"),
        F.col("id_cliente").alias("customer_id"),
        parse_day_first_date(F.col("fecha")).alias("sale_date"),
        F.col("producto").alias("product"),
        parse_number(F.col("monto")).alias("amount"),
        parse_number(F.col("ganancia")).alias("profit"),
        parse_number(F.col("rentabilidad_tasa")).alias("rate"),
        F.col("sucursal_venta").alias("branch_id"),
    )


def is_complete_sale(c=F.col) -> Column:
    return c("customer_id").isNotNull() & c("sale_date").isNotNull() & c("amount").isNotNull()


def prepare_sales(sales: DataFrame, keep: list[str] = []) -> DataFrame:
    """The sales extract with null tokens mapped and text repaired, and the columns ``keep``."""
    return prepare_text(sales.select(*SOURCE_SCHEMAS[SALES], *keep), TEXT_COLUMNS[SALES])


def clean_sales(sales: DataFrame | None, prepared: DataFrame | None = None, placed_by: list[str] = []) -> DataFrame:
    """Typed, deduplicated, complete sale rows.

    Null tokens become null and text is repaired (or ``prepared`` is that
    result); lines equal in the seven source fields keep the first; then
    dates and numbers are parsed, lines with no customer, date or amount are
    dropped, and the known text fixes are applied to the product.

    If ``prepared`` is already partitioned by columns that follow from the seven
    fields, ``placed_by`` names them, and repeats are found without a shuffle.
    """
    if prepared is None:
        prepared = prepare_sales(sales)
    kept = first_per_key(prepared, [*SALE_FIELDS, *placed_by])
    typed = typed_sales(kept).where(is_complete_sale())
    return typed.withColumn("product", apply_known_fixes(F.col("product")))


def rejected_sales(sales: DataFrame | None, prepared: DataFrame | None = None,
                   clean: DataFrame | None = None, **more: Column) -> DataFrame:
    """Every sales line that cleaning drops, with the first reason that applies.

    A line is a duplicate when an earlier line (or an earlier copy of the same
    line) has the same seven source fields; otherwise it is missing its
    customer, date or amount, in that order.

    ``clean`` holds the clean sales if they are already there. Of the complete
    lines, those that aren't among them are duplicates, so only line numbers and
    times are compared. ``more`` names further columns, computed from ``sale_date``.
    """
    if prepared is None:
        prepared = prepare_sales(sales)
    if clean is None:
        clean = clean_sales(None, prepared)
    line = ["line_no", "loaded_at", "sale_date"]
    missing = (F.when(F.col("id_cliente").isNull(), F.lit(REASON_MISSING_CUSTOMER))
               .when(parse_day_first_date(F.col("fecha")).isNull(), F.lit(REASON_MISSING_DATE))
               .when(parse_number(F.col("monto")).isNull(), F.lit(REASON_MISSING_AMOUNT)))
    complete = typed_sales(prepared).where(is_complete_sale()).select(*line, F.lit(1).alias("n"))
    surplus = (complete.union(clean.select(*line, F.lit(-1))).groupBy(*line).agg(F.sum("n").cast("int").alias("n"))
               .where("n > 0").select(*line, F.explode(F.array_repeat(F.lit(REASON_DUPLICATE), F.col("n"))).alias("reason")))
    rejected = surplus.union(_incomplete_lines(prepared.withColumn("__missing", missing).where("__missing is not null")))
    return rejected.select("line_no", "loaded_at", "reason", *[c.alias(name) for name, c in more.items()])


def _incomplete_lines(lines: DataFrame) -> DataFrame:
    """The incomplete lines with their reason: the first of equal ones misses a value, the rest repeat it.

    A grouped minimum finds the first line, and exact copies of a line are
    counted; both are combined map-side. They meet on the line number too, so
    thousands of equal lines under different numbers spread over all tasks.
    """
    line = [*SALE_FIELDS, "nro_linea", "lote"]
    copies = lines.groupBy(*line, "__missing").agg(F.count(F.lit(1)).alias("__copies"))
    first = (lines.groupBy(*SALE_FIELDS).agg(F.min(F.struct("nro_linea", "lote")).alias("__line"))
             .select(*[F.col(c).alias(f"__{c}") for c in SALE_FIELDS],
                     F.col("__line.nro_linea").alias("__nro_linea"),
                     F.col("__line.lote").alias("__lote"), F.lit(True).alias("__is_first")))
    same = F.lit(True)
    for c in line:
        same = same & F.col(c).eqNullSafe(F.col(f"__{c}"))

    def repeated(n: Column) -> Column:
        return F.array_repeat(F.lit(REASON_DUPLICATE), n.cast("int"))

    reasons = F.when(F.col("__is_first"), F.concat(F.array("__missing"), repeated(F.col("__copies") - 1))
                     ).otherwise(repeated(F.col("__copies")))
    return copies.join(first, same, "left").select(
        F.col("nro_linea").alias("line_no"), F.col("lote").alias("loaded_at"),
        parse_day_first_date(F.col("fecha")).alias("sale_date"), F.explode(reasons).alias("reason"))


def newest_corrections(corrections: DataFrame) -> DataFrame:
    """The newest correction of each line (linea_corregida) as the struct ``fixed`` of its fields.

    The latest landing counts, then the largest line number.
    """
    types = SOURCE_SCHEMAS[SALES]
    fields = F.struct(*[F.col(c).cast(types[c]).alias(c) for c in SALE_FIELDS])
    return corrections.where(F.col("linea_corregida").isNotNull()).groupBy("linea_corregida").agg(
        F.max_by(fields, F.struct("lote", "nro_linea")).alias("fixed"))


def corrected_sales(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """The sales lines with the fields of their newest correction, nulls included.

    A correction names its line in ``linea_corregida``. Corrections of unknown
    lines have no effect, and applying the same ones again changes nothing.
    """
    newest = newest_corrections(corrections)
    joined = sales.join(newest, sales["nro_linea"] == newest["linea_corregida"], "left")
    return joined.select(*[
        F.when(F.col("linea_corregida").isNotNull(), F.col(f"fixed.{c}")).otherwise(F.col(c)).alias(c)
        if c in SALE_FIELDS else F.col(c) for c in SOURCE_SCHEMAS[SALES]])


def double_counted_sales(clean: DataFrame) -> DataFrame:
    """Clean sales that repeat an earlier one under another spelling.

    Customer, date, amounts, rate and branch agree as typed values, and the
    products agree without accents, case and outer white space. Each surplus
    line comes with the first line of its sale. The first lines are a grouped
    minimum, of which only those of repeated sales meet the rows again.
    """
    keys = ["customer_id", "sale_date", "amount", "profit", "rate", "branch_id", "__product"]
    rows = clean.withColumn("__product", plain_spelling(F.col("product")))
    first = (rows.groupBy(*[F.col(c).alias(f"__key_{c}") for c in keys])
             .agg(F.min("line_no").alias("first_line_no"), F.max("line_no").alias("__last"))
             .where(F.col("__last") > F.col("first_line_no")))
    same = F.col("line_no") > F.col("first_line_no")
    for c in keys:
        same = same & F.col(c).eqNullSafe(F.col(f"__key_{c}"))
    return rows.join(first, same).select("line_no", "first_line_no", "customer_id", "sale_date",
                                         "product", "amount", "profit")


def clean_customers(customers: DataFrame) -> DataFrame:
    """Customer dimension: first line per id, normalized segment and flag."""
    prepared = prepare_text(customers.select(*SOURCE_SCHEMAS[CUSTOMERS]),
                            TEXT_COLUMNS[CUSTOMERS])
    kept = first_per_key(prepared, ["id"])
    return kept.select(
        F.col("id").alias("customer_id"),
        apply_known_fixes(F.lower(strip_edge_space(F.col("segmento")))).alias("segment"),
        parse_flag(F.col("cliente_estrategico")).alias("strategic"),
        F.col("ciudad").alias("city_id"),
        F.col("nro_linea").alias("line_no"),
    )


def clean_cities(cities: DataFrame) -> DataFrame:
    """City dimension: first line per id, repaired names (no trimming)."""
    prepared = prepare_text(cities.select(*SOURCE_SCHEMAS[CITIES]), TEXT_COLUMNS[CITIES])
    kept = first_per_key(prepared, ["id_ciudad"])
    return kept.select(
        F.col("id_ciudad").alias("city_id"),
        apply_known_fixes(F.col("ciudad")).alias("city"),
        apply_known_fixes(F.col("departamento")).alias("department"),
        apply_known_fixes(F.col("region")).alias("region"),
        F.col("nro_linea").alias("line_no"),
    )


def clean_branches(branches: DataFrame) -> DataFrame:
    """Branch dimension: first line per id, repaired names and managers."""
    prepared = prepare_text(branches.select(*SOURCE_SCHEMAS[BRANCHES]),
                            TEXT_COLUMNS[BRANCHES])
    kept = first_per_key(prepared, ["id_sucursal"])
    return kept.select(
        F.col("id_sucursal").alias("branch_id"),
        apply_known_fixes(F.col("sucursal")).alias("branch"),
        F.col("ciudad").alias("branch_city_id"),
        apply_known_fixes(F.col("gerente")).alias("manager"),
        F.col("nro_linea").alias("line_no"),
    )


def duplicate_dimension_keys(customers: DataFrame, cities: DataFrame,
                             branches: DataFrame) -> DataFrame:
    """Dimension lines dropped because an earlier line has the same key.

    One row per dropped line with the kept (smallest) line of its key. The
    smallest line per key is a grouped aggregate joined back on the key;
    keys are compared null-safely, so null ids form one key.
    """
    parts = []
    for name, df in ((CUSTOMERS, customers), (CITIES, cities), (BRANCHES, branches)):
        key = DIMENSION_KEYS[name]
        lines = df.select(F.col(key).alias("key_value"), F.col("nro_linea"))
        kept = lines.groupBy(F.col("key_value").alias("__key")).agg(
            F.min("nro_linea").alias("kept_line"))
        joined = lines.join(kept, F.col("key_value").eqNullSafe(F.col("__key")))
        parts.append(joined.select(
            F.lit(name).alias("table_name"), "key_value",
            F.col("kept_line"), F.col("nro_linea").alias("dropped_line"))
            .where(F.col("dropped_line") > F.col("kept_line")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repair_report(sources: dict[str, DataFrame]) -> DataFrame:
    """Every text value that repair changes: table, line, column, before, after.

    One pass per table: the changed columns of a line are collected into an
    array and exploded, so each table is scanned and repaired once.
    """
    parts = []
    for name, df in sources.items():
        cols = TEXT_COLUMNS[name]
        raw = {c: F.col(c).alias(f"__raw_{c}") for c in cols}
        repaired = repair_columns(df.select("nro_linea", *cols, *raw.values()), cols)
        changes = F.filter(
            F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(f"__raw_{c}").alias("raw"),
                               F.col(c).alias("repaired")) for c in cols]),
            lambda x: ~x["raw"].eqNullSafe(x["repaired"]))
        parts.append(repaired.select(
            F.lit(name).alias("table_name"), F.col("nro_linea").alias("line_no"),
            F.explode(changes).alias("x"))
            .select("table_name", "line_no", "x.column_name", "x.raw", "x.repaired"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Copies of a line delivered twice are identical; report each line once.
    return out.dropDuplicates(["table_name", "line_no", "column_name"])
