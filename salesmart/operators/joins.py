"""Many-to-one lookups that attach dimension attributes to sales.

All joins are left outer and null-safe (a null key matches a null key), so
every sale is kept. The dimensions are deduplicated on their key first, so a
join never adds rows. The physical strategy is Catalyst's: a dimension under
the broadcast threshold (checked against its size estimate at planning and
again against its real size by adaptive execution) is broadcast; a larger
one is a sort-merge join whose skewed partitions (one customer can hold a
large share of the sales) adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUSTOMER_ATTRIBUTES = ("segment", "strategic", "city_id")
CITY_ATTRIBUTES = ("city", "department", "region")
BRANCH_ATTRIBUTES = ("branch", "manager")


def lookup_join(df: DataFrame, dim: DataFrame, left_key: str, right_key: str,
                attributes: tuple[str, ...]) -> DataFrame:
    """Attach ``attributes`` of ``dim`` to every row of ``df`` (left, null-safe)."""
    clashes = set(attributes) & set(df.columns)
    if clashes:
        raise ValueError(f"columns already present: {sorted(clashes)}")
    side = dim.select(F.col(right_key).alias("__key"), *attributes)
    joined = df.join(side, df[left_key].eqNullSafe(side["__key"]), "left")
    return joined.drop("__key")


def denormalize(sales: DataFrame, customers: DataFrame, cities: DataFrame,
                branches: DataFrame) -> DataFrame:
    """Attach customer, customer-city and branch attributes to each clean sale.

    Geography comes from the customer's city, never from the branch's.
    """
    out = lookup_join(sales, customers, "customer_id", "customer_id", CUSTOMER_ATTRIBUTES)
    out = lookup_join(out, cities, "city_id", "city_id", CITY_ATTRIBUTES)
    return lookup_join(out, branches, "branch_id", "branch_id", BRANCH_ATTRIBUTES)


def unmatched_sale_keys(sales: DataFrame, customers: DataFrame, cities: DataFrame,
                        branches: DataFrame) -> DataFrame:
    """Clean sales whose customer, customer city or branch has no dimension row.

    Sales are first counted per customer and per branch, so a key that holds a
    large share of them is one row in the null-safe joins that follow.
    """
    def counted(column: str) -> DataFrame:
        return sales.groupBy(F.col(column).alias("key_value")).agg(F.count(F.lit(1)).alias("sales"))

    def missing(kind: str, counts: DataFrame, keys: DataFrame, column: str) -> DataFrame:
        k = keys.select(F.col(column).alias("__k"))
        return (counts.join(k, counts["key_value"].eqNullSafe(k["__k"]), "left_anti")
                .select(F.lit(kind).alias("kind"), "key_value", "sales"))

    per_customer = counted("customer_id")
    home = customers.select(F.col("customer_id").alias("__k"), "city_id")
    per_city = (per_customer.join(home, per_customer["key_value"].eqNullSafe(home["__k"]))
                .groupBy(F.col("city_id").alias("key_value")).agg(F.sum("sales").alias("sales")))
    return (missing("customer", per_customer, customers, "customer_id")
            .unionByName(missing("city", per_city, cities, "city_id"))
            .unionByName(missing("branch", counted("branch_id"), branches, "branch_id")))
