"""Customer analyses on the clean sales: activity over time, buying sequences, profit classes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.aggregates import exact_part, exact_rest, total
from salesmart.operators.quantiles import value_cell

# Customers behind the first 80 % of the profit are class A, the next 15 % class B.
CLASS_LIMITS = (("A", 0.8), ("B", 0.95))
CLASS_REST = "C"


def customer_activity(sales: DataFrame, days: int = 90) -> DataFrame:
    """Each customer's sales in the ``days`` days up to each sale date, and in as many before.

    The sales of a day are summed first. So a customer with a large share of all
    sales has at most one row per day in the window.
    """
    daily = sales.groupBy("customer_id", "sale_date").agg(F.count("*").alias("n"), *[
        F.sum(exact(F.col(c))).alias(f"{c}_{kind}") for c in ("amount", "profit")
        for kind, exact in (("part", exact_part), ("rest", exact_rest))])
    by_day = Window.partitionBy("customer_id").orderBy(F.datediff("sale_date", F.lit("1970-01-01").cast("date")))
    now, before = by_day.rangeBetween(1 - days, 0), by_day.rangeBetween(1 - 2 * days, -days)

    def over(name: str, window) -> Column:
        return F.coalesce(F.sum(f"{name}_part").over(window).cast("double") + F.sum(f"{name}_rest").over(window), F.lit(0.0))

    return daily.select(
        "customer_id", "sale_date", F.sum("n").over(now).alias("sales"), over("amount", now).alias("amount"),
        over("profit", now).alias("profit"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("previous_sales"),
        over("amount", before).alias("previous_amount"))


def next_product(sales: DataFrame, days: int = 90) -> DataFrame:
    """Which products customers buy on their next buying day, within ``days`` days.

    All sales of a product to a customer on one day are one purchase. ``share``
    is the pairs among all purchases of the product.
    """
    bought = sales.where(F.col("product").isNotNull()).select("customer_id", "sale_date", "product").distinct()
    baskets = bought.groupBy("customer_id", "sale_date").agg(F.collect_list("product").alias("products"))
    following = F.lead(F.struct("sale_date", "products")).over(Window.partitionBy("customer_id").orderBy("sale_date"))
    pairs = (baskets.withColumn("next", following)
             .where(F.datediff("next.sale_date", "sale_date") <= days)
             .select("customer_id", F.explode("products").alias("product"), "next.products")
             .select("customer_id", "product", F.explode("products").alias("next_product")))
    # Once per customer first, so that counting customers needs no list of them.
    found = (pairs.groupBy("product", "next_product", "customer_id").agg(F.count("*").alias("n"))
             .groupBy("product", "next_product").agg(F.sum("n").alias("times"), F.count("*").alias("customers")))
    purchases = bought.groupBy("product").agg(F.count("*").alias("purchases"))
    return found.join(purchases, "product").select(
        "product", "next_product", "times", "customers", (F.col("times") / F.col("purchases")).alias("share"))


def customer_profit_classes(sales: DataFrame) -> DataFrame:
    """Customers ranked by profit, with the share of the profit that those above them bring.

    A customer's place needs all larger profits. These are summed by value cell,
    a small table, and then within each cell, so no task sorts all customers.
    """
    customers = sales.groupBy("customer_id").agg(F.round(total(F.col("profit")), 2).alias("profit"))
    cell = value_cell(F.col("profit"))
    gain = F.greatest(F.col("profit"), F.lit(0.0)).cast("decimal(28,2)")
    values = customers.groupBy("profit").agg(F.count("*").alias("n"), F.sum(gain).alias("gain")).withColumn("cell", cell)
    above = Window.orderBy(F.desc("cell")).rowsBetween(Window.unboundedPreceding, -1)
    cells = values.groupBy("cell").agg(F.sum("n").alias("cell_n"), F.sum("gain").alias("cell_gain")).select(
        "cell", F.sum("cell_n").over(above).alias("n_above"), F.sum("cell_gain").over(above).alias("gain_above"),
        F.sum("cell_gain").over(Window.partitionBy()).alias("all_gain"))
    within = Window.partitionBy("cell").orderBy(F.desc("profit")).rowsBetween(Window.unboundedPreceding, -1)

    def before(name: str) -> Column:
        return F.coalesce(F.col(f"{name}_above"), F.lit(0)) + F.coalesce(F.sum(name).over(within), F.lit(0))

    share = F.try_divide(before("gain").cast("double"), F.col("all_gain").cast("double"))
    placed = values.join(cells, "cell").select("profit", (before("n") + 1).alias("rank"), share.alias("share_above"))
    label = F.lit(CLASS_REST)
    for name, limit in reversed(CLASS_LIMITS):
        label = F.when((F.col("profit") > 0) & (F.col("share_above") < limit), name).otherwise(label)
    return customers.join(placed, "profit").select("customer_id", "profit", "rank", "share_above", label.alias("class"))
