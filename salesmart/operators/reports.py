"""Report tables over the (filtered) sales fact.

Every grouped report drops rows whose group key is null, sums with
``total`` (0 when nothing is left) and averages with ``mean`` (plain mean of
non-null values). Each is one partial aggregate, one shuffle of at most one
row per group and task, and a final aggregate; hot groups (a customer or
branch with a large share of sales) are combined map-side. Results are
sorted as the dashboard shows them, with the group key breaking ties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.aggregates import exact_part, exact_rest, joined_sum, joined_total, mean, total
from salesmart.functions.labels import (count_label, money_label, month_name,
                                        percent_label, short_percent_label)
from salesmart.operators.quantiles import approx_quantiles, exact_quantiles

STRATEGIC_LABELS = {1: "Estratégico", 0: "No estratégico"}


# What the grouped reports compute.
MEASURES = {
    "sales": F.count, "profit": total, "amount": total, "rate": mean, "rate_diff": mean,
    "strategic_sales": lambda _: F.coalesce(F.sum("strategic"), F.lit(0)).cast("bigint")}


def measure(name: str) -> Column:
    """The aggregate behind a report column; all rows count as sales."""
    return MEASURES[name](F.lit(1) if name == "sales" else F.col(name)).alias(name)


def _combined(name: str) -> Column:
    """``measure`` from the sums and counts of groups of sales."""
    if name in ("sales", "strategic_sales"):
        return F.coalesce(F.sum(f"{name}_n"), F.lit(0)).cast("bigint").alias(name)
    if MEASURES[name] is total:
        return joined_total(name).alias(name)
    return F.try_divide(joined_sum(name), F.sum(f"{name}_n")).alias(name)


def grouping_number(columns: list[str], keys: list[str]) -> int:
    """The ``grouping`` of a set of keys among ``columns``."""
    return sum(1 << k for k, c in enumerate(reversed(columns)) if c not in keys)


def totals_by_sets(f: DataFrame, key_sets: list[list[str]], finest: list[list[str]] | None = None) -> DataFrame:
    """All measures of some sales for several sets of keys, told apart by ``grouping``, in one pass over them.

    The sales are first combined by each of the ``finest`` column lists (default:
    all keys together), which are few groups. The sets of keys are made up from
    these groups, so a sale isn't summed again for every set. Each set needs a
    list that holds all its keys.
    """
    columns = sorted({c for keys in key_sets for c in keys})
    finest = finest or [columns]
    parts = {f"{c}_{kind}": exact(F.col(c)) for c in ("profit", "amount", "rate", "rate_diff")
             for kind, exact in (("part", exact_part), ("rest", exact_rest))}
    groups = f.withColumns(parts).groupingSets([[F.col(c) for c in keys] for keys in finest], *columns).agg(
        F.grouping_id().alias("finest"), F.count(F.lit(1)).alias("sales_n"), F.sum("strategic").alias("strategic_sales_n"),
        F.count("rate").alias("rate_n"), F.count("rate_diff").alias("rate_diff_n"), *[F.sum(c).alias(c) for c in parts])
    wanted = F.lit(False)
    for keys in key_sets:
        source = next(among for among in finest if set(keys) <= set(among))
        wanted = wanted | ((F.col("grouping") == grouping_number(columns, keys))
                           & (F.col("finest") == grouping_number(columns, source)))
    rows = groups.groupingSets([[*map(F.col, keys), F.col("finest")] for keys in key_sets], *columns, "finest").agg(
        F.grouping_id().alias("grouping"), *[_combined(m) for m in MEASURES])
    # ``finest`` is a key of every set, so its bit, the last one, says nothing.
    return rows.withColumn("grouping", F.shiftright("grouping", 1)).where(wanted).drop("finest")


class SalesTotals:
    """All measures of some sales for several sets of keys, from one pass over them.

    The grouped reports take it in place of the sales. ``save`` writes the totals,
    one row per group, so that reading them doesn't compute them again.
    """

    def __init__(self, f: DataFrame, key_sets: list[list[str]], save, finest: list[list[str]] | None = None):
        self._columns = sorted({c for keys in key_sets for c in keys})
        self._rows = save(totals_by_sets(f, key_sets, finest))

    def rows(self, keys: list[str]) -> DataFrame:
        """The groups of one of the key sets."""
        return self._rows.where(F.col("grouping") == grouping_number(self._columns, keys)).select(*keys, *MEASURES)


def grouped(f: DataFrame | SalesTotals, keys: list[str], measures: list[str],
            order: list[Column] | None = None) -> DataFrame:
    """The ``measures`` of ``f`` per non-null ``keys``, sorted (keys break ties)."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    if isinstance(f, SalesTotals):
        out = f.rows(keys).where(present).select(*keys, *measures)
    else:
        out = f.where(present).groupBy(*keys).agg(*[measure(m) for m in measures])
    return out.orderBy(*(order or []), *[F.col(k).asc() for k in keys])


def _rate_in_percent(df: DataFrame) -> DataFrame:
    return df.withColumn("rate", F.col("rate") * 100).withColumnRenamed("rate", "rate_pct")


def kpi_summary(f: DataFrame | SalesTotals) -> DataFrame:
    """One row: total profit, total amount, mean rate in percent, strategic sales."""
    measures = ["profit", "amount", "rate", "strategic_sales"]
    return _rate_in_percent(f.rows([]).select(*measures) if isinstance(f, SalesTotals)
                            else f.agg(*[measure(m) for m in measures]))


def kpi_labels(kpi: DataFrame) -> DataFrame:
    """Display labels of the one-row kpi_summary."""
    return kpi.select(
        money_label(F.col("profit")).alias("profit_label"),
        money_label(F.col("amount")).alias("amount_label"),
        percent_label(F.col("rate_pct")).alias("rate_label"),
        count_label(F.col("strategic_sales")).alias("strategic_label"))


def kpi_by_region(f: DataFrame) -> DataFrame:
    """The headline figures per region."""
    return _rate_in_percent(grouped(f, ["region"], ["profit", "amount", "rate", "strategic_sales"], [F.desc("profit")]))


def _with_month_name(df: DataFrame) -> DataFrame:
    cols = df.columns
    at = cols.index("month") + 1
    return df.select(*cols[:at], month_name(F.col("month")).alias("month_name"), *cols[at:])


def profit_by_month(f: DataFrame) -> DataFrame:
    """Profit per month number, years pooled, in month order."""
    return _with_month_name(grouped(f, ["month"], ["profit"]))


def monthly_trend(f: DataFrame) -> DataFrame:
    """Profit and amount per month number, years pooled."""
    return _with_month_name(grouped(f, ["month"], ["profit", "amount"]))


def profit_by_year_month(f: DataFrame) -> DataFrame:
    """Profit per calendar year and month."""
    return _with_month_name(grouped(f, ["year", "month"], ["profit"]))


def monthly_profit_by_product(f: DataFrame) -> DataFrame:
    """Profit per month number and product, years pooled."""
    return _with_month_name(grouped(f, ["month", "product"], ["profit"]))


def _with_share(df: DataFrame, value: str, share: str = "share") -> DataFrame:
    # The input has one row per group (a handful), so one window over all of
    # them is small.
    return df.withColumn(share, F.try_divide(F.col(value), F.sum(value).over(Window.partitionBy())))


def profit_by_product_type(f: DataFrame) -> DataFrame:
    """Profit per product type and its share of the total profit."""
    out = grouped(f, ["product_type"], ["profit"], [F.desc("profit")])
    return _with_share(out, "profit")


def profit_by_product(f: DataFrame) -> DataFrame:
    """Total profit per product, ascending."""
    return grouped(f, ["product"], ["profit"], [F.asc("profit")])


def rate_by_product(f: DataFrame) -> DataFrame:
    """Mean rate per product, as a fraction and in percent, ascending."""
    out = grouped(f, ["product"], ["rate"], [F.asc_nulls_last("rate")])
    return out.withColumn("rate_pct", F.col("rate") * 100)


def band_thresholds(f: DataFrame) -> DataFrame:
    """Exact quartiles of the amounts of ``f``, truncated to whole pesos."""
    q = exact_quantiles(f, "amount", (0.25, 0.75), ("q1", "q3"))
    return q.select(F.col("q1").cast("bigint").alias("q1"), F.col("q3").cast("bigint").alias("q3"))


def approx_band_thresholds(f: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (rank error n / accuracy), truncated to whole pesos."""
    q = approx_quantiles(f, "amount", (0.25, 0.75), accuracy, ("q1", "q3"))
    return q.select(F.col("q1").cast("bigint").alias("q1"), F.col("q3").cast("bigint").alias("q3"))


def amount_by_type_and_band(f: DataFrame) -> DataFrame:
    """Amount per product type and stored amount band."""
    return grouped(f, ["product_type", "amount_band"], ["amount"])


def profit_by_segment(f: DataFrame) -> DataFrame:
    """Total profit per segment, descending."""
    return grouped(f, ["segment"], ["profit"], [F.desc("profit")])


def differential_by_segment(f: DataFrame) -> DataFrame:
    """Mean stored rate differential per segment, as a fraction and in points."""
    out = grouped(f, ["segment"], ["rate_diff"], [F.desc_nulls_last("rate_diff")])
    return out.withColumn("diff_pct", F.col("rate_diff") * 100)


def band_distribution(f: DataFrame) -> DataFrame:
    """Sales per stored amount band and the band's share, most frequent first."""
    out = grouped(f, ["amount_band"], ["sales"], [F.desc("sales")])
    return _with_share(out, "sales")


def strategic_distribution(f: DataFrame) -> DataFrame:
    """Sales of strategic and non-strategic customers and their shares."""
    label = F.when(F.col("strategic") == 1, F.lit(STRATEGIC_LABELS[1])) \
        .when(F.col("strategic") == 0, F.lit(STRATEGIC_LABELS[0]))
    out = grouped(f, ["strategic"], ["sales"]).select(label.alias("label"), "sales").where("label is not null")
    return _with_share(out.orderBy(F.desc("sales"), "label"), "sales")


def profit_by_region(f: DataFrame) -> DataFrame:
    """Total profit per region, descending."""
    return grouped(f, ["region"], ["profit"], [F.desc("profit")])


def profit_by_department(f: DataFrame) -> DataFrame:
    """Total profit per department, ascending."""
    return grouped(f, ["department"], ["profit"], [F.asc("profit")])


def profit_by_city(f: DataFrame) -> DataFrame:
    """Total profit per city name (cities sharing a name merge), descending."""
    return grouped(f, ["city"], ["profit"], [F.desc("profit")])


def profit_by_region_segment(f: DataFrame) -> DataFrame:
    """Total profit per region and segment."""
    return grouped(f, ["region", "segment"], ["profit"])


def rate_by_branch(f: DataFrame) -> DataFrame:
    """Mean rate per branch name, as a fraction and in percent, ascending."""
    out = grouped(f, ["branch"], ["rate"], [F.asc_nulls_last("rate")])
    return out.withColumn("rate_pct", F.col("rate") * 100)


def _profit_order() -> list[Column]:
    return [F.desc_nulls_last("profit"), F.asc("line_no")]


def top_sales(f: DataFrame, k: int = 10) -> DataFrame:
    """The k most profitable sales, numbered from 1.

    ``orderBy(...).limit(k)`` plans as a per-task top-k merged on one task;
    the numbering then runs over those k rows only.
    """
    top = f.orderBy(*_profit_order()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_profit_order())))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "line_no", "customer_id", "product",
        "segment", "amount", "profit", short_percent_label(F.col("rate")).alias("rate_label")
    ).orderBy("rank")


def top_sales_per_branch(f: DataFrame, k: int = 10) -> DataFrame:
    """The k most profitable sales within each branch name.

    A ``row_number() <= k`` filter lets Spark keep only k rows per branch in
    every task before the shuffle, so a branch with most of the sales does
    not send all of them to one task.
    """
    w = Window.partitionBy("branch").orderBy(*_profit_order())
    ranked = f.where(F.col("branch").isNotNull()).withColumn("rank", F.row_number().over(w))
    return (ranked.where(F.col("rank") <= k)
            .select("branch", F.col("rank").cast("int").alias("rank"), "line_no",
                    "customer_id", "product", "amount", "profit")
            .orderBy("branch", "rank"))


def top_customers_by_profit(f: DataFrame, k: int = 10) -> DataFrame:
    """The k customers whose sales bring the most profit in total."""
    per_customer = f.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        total(F.col("profit")).alias("profit"), F.count(F.lit(1)).alias("sales"),
        total(F.col("amount")).alias("amount"))
    order = [F.desc("profit"), F.asc("customer_id")]
    top = per_customer.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "customer_id",
                         "profit", "sales", "amount").orderBy("rank")


def branch_scorecard(f: DataFrame) -> DataFrame:
    """Branch and manager ranking by profit with amount, sales and mean rate."""
    out = grouped(f, ["branch", "manager"], ["profit", "amount", "sales", "rate"])
    # One row per branch and manager, a small table: one window numbers it.
    order = [F.desc("profit"), F.asc("branch"), F.asc("manager")]
    ranked = out.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "branch", "manager",
                         "profit", "amount", "sales", "rate",
                         short_percent_label(F.col("rate")).alias("rate_label")).orderBy("rank")


def best_worst_month(f: DataFrame) -> DataFrame:
    """Months with the highest and lowest profit; the smaller month wins a tie."""
    months = profit_by_month(f)
    return months.agg(
        F.max_by("month_name", F.struct(F.col("profit"), -F.col("month"))).alias("best_month"),
        F.max("profit").alias("best_profit"),
        F.min_by("month_name", F.struct(F.col("profit"), F.col("month"))).alias("worst_month"),
        F.min("profit").alias("worst_profit"))


def filter_domains(fact: DataFrame) -> DataFrame:
    """The values offered by the report filters, numbered per column.

    Years are numbered numerically, text by code point. The distinct values
    of the four columns are a handful, so the numbering window is small.
    """
    cols = {"year": F.col("year"), "region": F.col("region"),
            "segment": F.col("segment"), "product_type": F.col("product_type")}
    stacked = fact.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), c.cast("string").alias("value"),
                 c.cast("int").alias("__num") if n == "year" else F.lit(None).cast("int").alias("__num"))
        for n, c in cols.items()])).alias("x")).select("x.*")
    distinct = stacked.where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy(F.col("__num").asc_nulls_last(),
                                                  F.col("value").cast("binary"))
    return (distinct.withColumn("pos", F.row_number().over(w).cast("int"))
            .select("column_name", "value", "pos").orderBy("column_name", "pos"))
