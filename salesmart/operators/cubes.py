"""Stored totals and customer counts that answer any choice of report filters.

Both tables have one row for each combination of values, with null for all values
of a column together. They are built from the finest combinations, so the sales
are read once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.aggregates import exact_part, exact_rest, joined_total

CUBE_COLUMNS = ("year", "month", "region", "segment", "product_type")
CUSTOMER_COLUMNS = ("year", "region", "segment", "product_type")
#: Registers of a customer sketch, as a power of two: a standard error of 0.8 %.
SKETCH_SIZE = 14


def _all_choices(finest: DataFrame, columns: tuple[str, ...], merged: list[Column]) -> DataFrame:
    """``merged`` for every choice of columns; all rows together have a row even if there are none."""
    cells = finest.cube(*columns).agg(*merged).where(reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in columns]))
    kinds = dict(finest.dtypes)
    return cells.unionByName(finest.agg(*merged).select(*[F.lit(None).cast(kinds[c]).alias(c) for c in columns], "*"))


def report_cube(f: DataFrame) -> DataFrame:
    """Totals of the filtered sales for every combination of filter values and months."""
    sums = [F.sum(exact(F.col(c))).alias(f"{c}_{kind}") for c in ("profit", "amount", "rate")
            for kind, exact in (("part", exact_part), ("rest", exact_rest))]
    finest = f.groupBy(*CUBE_COLUMNS).agg(
        F.count("*").alias("n"), F.count("rate").alias("rated"), F.sum("strategic").alias("strategic"), *sums)

    def count(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast("bigint")

    return _all_choices(finest, CUBE_COLUMNS, [
        count("n").alias("sales"), joined_total("profit").alias("profit"), joined_total("amount").alias("amount"),
        count("rated").alias("rated_sales"), joined_total("rate").alias("rate_sum"), count("strategic").alias("strategic_sales")])


def chosen_cells(cube: DataFrame, columns: tuple[str, ...], filters: dict[str, list | None], split_by: tuple[str, ...] = ()) -> DataFrame:
    """The cells that make up a choice of filters.

    ``None`` is every value, an empty list none. The cells are apart by the
    filtered columns and by ``split_by``.
    """
    for c in columns:
        chosen = filters.get(c)
        if chosen is not None:
            cube = cube.where(F.col(c).isin(*chosen) if chosen else F.lit(False))
        else:
            cube = cube.where(F.col(c).isNotNull() if c in split_by else F.col(c).isNull())
    return cube


def summary_from_cube(cube: DataFrame, **filters: list | None) -> DataFrame:
    """The sections of the executive summary page (kpi, month, product_type) for any filters.

    ``filters`` gives lists of values for columns of the cube.
    """
    def section(name: str, *keys: str) -> DataFrame:
        key = F.col(keys[0]).cast("string") if keys else F.lit(None).cast("string")
        cells = chosen_cells(cube, CUBE_COLUMNS, filters, keys).withColumn("key", key)
        sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("sales", "profit", "amount", "strategic_sales")]
        mean_rate = F.try_divide(F.sum("rate_sum"), F.sum("rated_sales")).alias("rate")
        grouped = cells.groupBy("key") if keys else cells.groupBy()
        found = grouped.agg(*sums, mean_rate)
        return (found if keys else found.withColumn("key", F.lit(None).cast("string"))).select(
            F.lit(name).alias("section"), "key", "sales", "profit", "amount", "rate", "strategic_sales")

    return section("kpi").unionByName(section("month", "month")).unionByName(section("product_type", "product_type"))


def customer_sketches(f: DataFrame) -> DataFrame:
    """Mergeable counts of distinct customers for the finest combinations of filter values."""
    strategic = F.when(F.col("strategic") == 1, F.col("customer_id"))
    return f.groupBy(*CUSTOMER_COLUMNS).agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("customers"),
        F.hll_sketch_agg(strategic, F.lit(SKETCH_SIZE)).alias("strategic_customers"))


def _estimates() -> list[Column]:
    return [F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(c)), F.lit(0)).cast("bigint").alias(c)
            for c in ("customers", "strategic_customers")]


def customers_by_filter(sketches: DataFrame) -> DataFrame:
    """Distinct customers for every combination of filter values, within a few percent."""
    return _all_choices(sketches, CUSTOMER_COLUMNS, _estimates())


def count_customers(sketches: DataFrame, **filters: list | None) -> DataFrame:
    """One row: distinct customers and strategic ones for any lists of filter values."""
    return chosen_cells(sketches, CUSTOMER_COLUMNS, filters, CUSTOMER_COLUMNS).agg(*_estimates())
