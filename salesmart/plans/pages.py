"""Dashboard pages: every grouped section of a page from one pass over the sales.

A page groups the filtered fact by several key sets (months, product types,
...). Instead of one aggregate per section, one scan totals the sales by all
keys together, and ``GROUPING SETS`` makes up the sections from these few
groups; ``grouping`` tells them apart. The result is long-form: ``section``
names the section and ``key``/``key2`` hold its group key values as text.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators import forecast as FC
from salesmart.operators import reports as R
from salesmart.plans.mart import materialize

PAGE_COLUMNS = ("section", "key", "key2", "sales", "profit", "amount", "rate",
                "rate_diff", "strategic_sales")


def sectioned_aggregate(f: DataFrame, sections: dict[str, list[str]]) -> DataFrame:
    """Sales, profit, amount, mean rate, mean differential and strategic sales
    for every section's key set, in one pass over the sales."""
    cols = sorted({c for keys in sections.values() for c in keys})
    agg = R.totals_by_sets(f, list(sections.values()))

    def pick(value) -> Column:
        """``value(name, keys)`` of the section that the row belongs to."""
        return F.coalesce(*[F.when(F.col("grouping") == R.grouping_number(cols, keys), value(name, keys))
                            for name, keys in sections.items()])

    def key(i: int):
        return lambda _, keys: F.col(keys[i]).cast("string") if len(keys) > i else F.lit(None).cast("string")

    complete = pick(lambda _, keys: reduce(and_, [F.col(k).isNotNull() for k in keys], F.lit(True)))
    return (agg.where(complete).select(pick(lambda name, _: F.lit(name)).alias("section"),
                                       pick(key(0)).alias("key"), pick(key(1)).alias("key2"),
                                       *PAGE_COLUMNS[3:])
            .orderBy("section", "key", "key2"))


def _extra(df: DataFrame, section: str, **columns) -> DataFrame:
    """Rows of a section that isn't a grouping, in the page's columns."""
    types = dict(key="string", key2="string", sales="bigint", strategic_sales="bigint")
    return df.select(F.lit(section).alias("section"), *[
        columns.get(c, F.lit(None)).cast(types.get(c, "double")).alias(c) for c in PAGE_COLUMNS[1:]])


def executive_summary_page(f: DataFrame) -> DataFrame:
    """Headline figures, profit per month, per product type, monthly trend."""
    return sectioned_aggregate(f, {"kpi": [], "month": ["month"],
                                   "product_type": ["product_type"]})


def products_page(f: DataFrame) -> DataFrame:
    """Profit and mean rate per product, per month and product, per type and
    band, and the thresholds of the bands."""
    edges = R.band_thresholds(f).select(F.explode(F.create_map(
        F.lit("q1"), F.col("q1"), F.lit("q3"), F.col("q3"))).alias("name", "edge"))
    return sectioned_aggregate(f, {
        "product": ["product"], "month_product": ["month", "product"],
        "type_band": ["product_type", "amount_band"]}).unionByName(
            _extra(edges, "band_threshold", key=F.col("name"), amount=F.col("edge")))


def customers_page(f: DataFrame) -> DataFrame:
    """Per segment (profit, differential), per band and per strategic flag, and
    the top sales by rank and line number."""
    return sectioned_aggregate(f, {
        "segment": ["segment"], "band": ["amount_band"], "strategic": ["strategic"]}).unionByName(
            _extra(R.top_sales(f), "top_sale", key=F.col("rank"), key2=F.col("line_no"),
                   profit=F.col("profit"), amount=F.col("amount")))


def geography_page(f: DataFrame) -> DataFrame:
    """Profit per region, department, city, and region with segment."""
    return sectioned_aggregate(f, {"region": ["region"], "department": ["department"],
                                   "city": ["city"], "region_segment": ["region", "segment"]})


def branches_page(f: DataFrame) -> DataFrame:
    """Branch and manager scorecard, profit per month, mean rate per branch, and
    the best and worst month."""
    months = R.best_worst_month(f)
    page = sectioned_aggregate(f, {"branch_manager": ["branch", "manager"],
                                   "month": ["month"], "branch": ["branch"]})
    for end in ("best", "worst"):
        page = page.unionByName(_extra(months, f"{end}_month", key=F.col(f"{end}_month"),
                                       profit=F.col(f"{end}_profit")))
    return page


def forecast_page(fact: DataFrame, n: int = FC.WINDOW_WEEKS) -> DataFrame:
    """Weekly history with the fitted trend, the moving-average projection
    and the trend projection, each row carrying the mean weekly change."""
    complete = FC.complete_weeks(FC.weekly_totals(fact))
    fit = FC.linear_trend_forecast(complete)
    history = (complete.crossJoin(F.broadcast(fit.select("slope", "intercept")))
               .select(F.lit(FC.HISTORY_KIND).alias("kind"), "week", "sales", "profit",
                       "amount", (F.col("intercept") + F.col("slope") * F.col("week"))
                       .alias("fitted")))
    ma = FC.moving_average_forecast(complete, n).where(F.col("next_week").isNotNull()).select(
        F.lit(FC.PROJECTION_KIND).alias("kind"), F.col("next_week").alias("week"),
        F.lit(None).cast("bigint").alias("sales"), F.col("forecast").alias("profit"),
        F.lit(None).cast("double").alias("amount"), F.lit(None).cast("double").alias("fitted"))
    trend = fit.where(F.col("forecast").isNotNull()).select(
        F.lit("Proyección (tendencia)").alias("kind"), F.col("next_week").alias("week"),
        F.lit(None).cast("bigint").alias("sales"), F.col("forecast").alias("profit"),
        F.lit(None).cast("double").alias("amount"), F.col("forecast").alias("fitted"))
    change = FC.mean_weekly_change(complete, n)
    rows = history.unionByName(ma).unionByName(trend)
    return rows.crossJoin(change).orderBy("week", "kind")


def _measures(df: DataFrame, page: str, section: str, keys: list[str]) -> DataFrame:
    """One row per row of ``df`` and column that isn't a key."""
    kinds = dict(df.dtypes)
    cells = F.array(*[F.struct(
        F.lit(c).alias("measure"),
        (F.lit(None) if kinds[c] == "string" else F.col(c)).cast("double").alias("value"),
        (F.col(c) if kinds[c] == "string" else F.lit(None)).cast("string").alias("label"))
        for c in df.columns if c not in keys])
    key1, key2 = [F.col(k).cast("string") for k in keys] + [F.lit("")] * (2 - len(keys))
    return df.select(F.lit(page).alias("page"), F.lit(section).alias("section"),
                     key1.alias("key1"), key2.alias("key2"), F.explode(cells).alias("x")
                     ).select("page", "section", "key1", "key2", "x.*")


def dashboard(f: DataFrame, fact: DataFrame) -> DataFrame:
    """Every section of all six pages, one row per figure or label.

    ``f`` holds the filtered sales; the forecast page reads all of ``fact``. All
    grouped sections come from one pass over the sales, and the forecasts from
    one; only the top sales and the band thresholds read them again.
    """
    key_sets = [[], ["month"], ["product_type"], ["product"], ["month", "product"], ["product_type", "amount_band"],
                ["segment"], ["amount_band"], ["strategic"], ["region"], ["department"], ["city"],
                ["region", "segment"], ["branch", "manager"], ["branch"]]
    # All keys together would be nearly as many groups as sales.
    finest = [["month", "product_type", "product", "amount_band", "segment", "strategic", "region"],
              ["department", "city"], ["branch", "manager"]]
    totals = R.SalesTotals(f, key_sets, lambda rows: materialize(rows, "dashboard-totals"), finest)
    weeks = materialize(FC.complete_weeks(FC.weekly_totals(fact)), "dashboard-weeks")
    from_sales = {R.top_sales, R.band_thresholds}
    pages = {
        "summary": (totals, {R.kpi_summary: [], R.profit_by_month: ["month"],
                        R.profit_by_product_type: ["product_type"], R.monthly_trend: ["month"]}),
        "products": (totals, {R.profit_by_product: ["product"], R.rate_by_product: ["product"],
                         R.monthly_profit_by_product: ["month", "product"], R.band_thresholds: [],
                         R.amount_by_type_and_band: ["product_type", "amount_band"]}),
        "customers": (totals, {R.profit_by_segment: ["segment"], R.differential_by_segment: ["segment"],
                          R.top_sales: ["rank"], R.band_distribution: ["amount_band"],
                          R.strategic_distribution: ["label"]}),
        "geography": (totals, {R.profit_by_region: ["region"], R.profit_by_department: ["department"],
                          R.profit_by_city: ["city"], R.profit_by_region_segment: ["region", "segment"]}),
        "branches": (totals, {R.branch_scorecard: ["branch", "manager"], R.best_worst_month: [],
                         R.profit_by_month: ["month"], R.rate_by_branch: ["branch"]}),
        "forecast": (weeks, {FC.recent_weeks: ["week"], FC.moving_average_forecast: [],
                             FC.mean_weekly_change: [], FC.linear_trend_forecast: [],
                             FC.fitted_trend: ["week"], FC.history_with_forecast: ["kind", "week"]}),
    }
    return reduce(DataFrame.unionByName, [
        _measures(report(f if report in from_sales else rows), page, report.__name__, keys)
        for page, (rows, reports) in pages.items() for report, keys in reports.items()])
