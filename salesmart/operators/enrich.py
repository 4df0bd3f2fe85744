"""Enrichment of the joined sales: product type, amount band, rate
differential and calendar parts.

The band edges (first and third quartile of all amounts) and the mean rate
per product are global statistics: they are computed over the whole fact
before any report filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.aggregates import exact_sum
from salesmart.operators.quantiles import approx_quantiles, exact_quantiles

# Products that are credit; every other value (other spellings and null
# included) is an investment.
CREDIT_PRODUCTS = ("libre inversion", "hipotecario", "libranza", "tarjeta credito")
CREDIT_LABEL = "Crédito"
INVESTMENT_LABEL = "Inversión"
# Amount bands: (0, q1], (q1, q3], above q3; amounts of 0 or less get none.
BAND_LOW, BAND_MID, BAND_HIGH = "Bajo", "Medio", "Alto"


def classify_product(df: DataFrame, column: str = "product") -> DataFrame:
    """Add ``product_type``: credit for the exact credit names, else investment."""
    is_credit = F.col(column).isin(*CREDIT_PRODUCTS)
    return df.withColumn("product_type", F.when(is_credit, F.lit(CREDIT_LABEL))
                         .otherwise(F.lit(INVESTMENT_LABEL)))


def amount_quartiles(df: DataFrame, column: str = "amount") -> DataFrame:
    """One row (q1, q3): exact interpolated quartiles of all amounts."""
    return exact_quantiles(df, column, (0.25, 0.75), ("q1", "q3"))


def approx_amount_quartiles(df: DataFrame, column: str = "amount",
                            accuracy: int = 10000) -> DataFrame:
    """One row (q1, q3) within n / accuracy positions of the exact quartiles."""
    return approx_quantiles(df, column, (0.25, 0.75), accuracy, ("q1", "q3"))


def band_amount(df: DataFrame, quartiles: DataFrame, column: str = "amount") -> DataFrame:
    """Add ``amount_band`` from a one-row (q1, q3) table."""
    amount = F.col(column)
    band = (F.when(amount <= 0, F.lit(None).cast("string"))
            .when(amount <= F.col("__q1"), F.lit(BAND_LOW))
            .when(amount <= F.col("__q3"), F.lit(BAND_MID))
            .when(amount > F.col("__q3"), F.lit(BAND_HIGH)))
    edges = quartiles.select(F.col("q1").alias("__q1"), F.col("q3").alias("__q3"))
    # The edge table has exactly one row.
    return (df.crossJoin(F.broadcast(edges)).withColumn("amount_band", band)
            .drop("__q1", "__q3"))


def product_rate_means(df: DataFrame) -> DataFrame:
    """Per non-null product: sales, sales with a rate, and the plain mean rate."""
    return (df.where(F.col("product").isNotNull()).groupBy("product")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.count("rate").alias("rated_sales"),
                 F.try_divide(exact_sum(F.col("rate")), F.count("rate")).alias("mean_rate")))


def rate_differential(df: DataFrame, means: DataFrame) -> DataFrame:
    """Add ``rate_diff``: the rate minus the mean rate of its product.

    Some products hold most sales, so a shuffle join on product is uneven.
    Pass ``means`` as a written table: Spark then knows its size in bytes and
    broadcasts it when small, and adaptive execution splits skew otherwise.
    """
    side = means.select(F.col("product").alias("__product"),
                        F.col("mean_rate").alias("__mean_rate"))
    joined = df.join(side, df["product"] == side["__product"], "left")
    return (joined.withColumn("rate_diff", F.col("rate") - F.col("__mean_rate"))
            .drop("__product", "__mean_rate"))


def calendar_parts(df: DataFrame, column: str = "sale_date") -> DataFrame:
    """Add calendar ``year``, ``month``, ``quarter`` and ISO-8601 ``week``."""
    d = F.col(column)
    return df.withColumns({"year": F.year(d), "month": F.month(d),
                           "quarter": F.quarter(d), "week": F.weekofyear(d)})
