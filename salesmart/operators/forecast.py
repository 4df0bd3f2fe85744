"""Weekly totals and next-week profit forecasts.

``weekly_totals`` is one distributed aggregate of the fact; it leaves at most
53 rows (ISO week numbers), so the windows that trim and order it afterwards
run over a table of known, small size. Weeks of different years are pooled
unless the caller restricts the fact to one year (``forecast_for_year``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.aggregates import mean, total
from salesmart.functions.labels import billions_label, signed_percent_label

WINDOW_WEEKS = 4
HISTORY_KIND = "Histórico"
PROJECTION_KIND = "Proyección (MA)"


def weekly_totals(fact: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Sale count, profit and amount per ISO week number (per ``keys`` too)."""
    return (fact.where(F.col("week").isNotNull())
            .groupBy(*keys, "week").agg(
                F.count(F.lit(1)).alias("sales"),
                total(F.col("profit")).alias("profit"),
                total(F.col("amount")).alias("amount"))
            .select(*keys, F.col("week").cast("int").alias("week"), "sales", "profit", "amount"))


def complete_weeks(weekly: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Weekly totals without the lowest and highest week present (per ``keys``)."""
    w = Window.partitionBy(*keys).orderBy("week")
    inner = F.lag("week").over(w).isNotNull() & F.lead("week").over(w).isNotNull()
    return (weekly.withColumn("__inner", inner).where("__inner").drop("__inner")
            .orderBy(*keys, "week"))


def recent_weeks(complete: DataFrame, n: int = WINDOW_WEEKS) -> DataFrame:
    """The n latest complete weeks in week order; ``pos`` numbers them from 1."""
    latest = Window.orderBy(F.desc("week"))
    top = complete.withColumn("__rn", F.row_number().over(latest))
    top = top.where(F.col("__rn") <= n)
    top = top.withColumn("__m", F.count(F.lit(1)).over(Window.partitionBy()))
    return (top.select("week", (F.col("__m") - F.col("__rn") + 1).cast("int").alias("pos"),
                       "sales", "profit", "amount").orderBy("week"))


def moving_average_forecast(complete: DataFrame, n: int = WINDOW_WEEKS) -> DataFrame:
    """One row: next week, weeks used and the mean profit of the recent weeks."""
    recent = recent_weeks(complete, n)
    nxt = complete.agg((F.max("week") + 1).cast("int").alias("next_week"))
    avg = recent.agg(F.count(F.lit(1)).alias("weeks_used"), mean(F.col("profit")).alias("forecast"))
    return nxt.crossJoin(avg).select("next_week", "weeks_used", "forecast")


def mean_weekly_change(complete: DataFrame, n: int = WINDOW_WEEKS) -> DataFrame:
    """One row: 100 x mean of later/earlier - 1 over consecutive recent weeks."""
    recent = recent_weeks(complete, n)
    prev = F.lag("profit").over(Window.orderBy("week"))
    changes = recent.withColumn("__prev", prev).withColumn(
        "__change", F.when(F.col("__prev") != 0, F.col("profit") / F.col("__prev") - 1))
    return changes.agg((F.avg("__change") * 100).alias("change_pct"))


def _fit(complete: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    g = complete.groupBy(*keys) if keys else complete.groupBy()
    return g.agg(
        F.count(F.lit(1)).alias("weeks"),
        F.regr_slope("profit", "week").alias("slope"),
        F.regr_intercept("profit", "week").alias("intercept"),
        (F.max("week") + 1).cast("int").alias("next_week"))


def linear_trend_forecast(complete: DataFrame) -> DataFrame:
    """One row: least-squares line of profit on week, projected one week ahead."""
    fit = _fit(complete)
    return fit.select(
        "slope", "intercept", "next_week",
        (F.col("intercept") + F.col("slope") * F.col("next_week")).alias("forecast"))


def fitted_trend(complete: DataFrame) -> DataFrame:
    """Each complete week's profit beside the fitted line's value."""
    fit = linear_trend_forecast(complete).select("slope", "intercept")
    # The fit is one row.
    return (complete.crossJoin(F.broadcast(fit))
            .select("week", "profit",
                    (F.col("intercept") + F.col("slope") * F.col("week")).alias("fitted"))
            .orderBy("week"))


def history_with_forecast(complete: DataFrame, n: int = WINDOW_WEEKS) -> DataFrame:
    """Historical weekly profit plus the moving-average projection row."""
    history = complete.select(F.lit(HISTORY_KIND).alias("kind"), "week", "profit")
    projection = moving_average_forecast(complete, n).where(F.col("next_week").isNotNull()) \
        .select(F.lit(PROJECTION_KIND).alias("kind"), F.col("next_week").alias("week"),
                F.col("forecast").alias("profit"))
    return history.unionByName(projection).orderBy("week", "kind")


def forecast_labels(complete: DataFrame, n: int = WINDOW_WEEKS) -> DataFrame:
    """One row of display labels: moving average, weekly change and trend."""
    ma = moving_average_forecast(complete, n).select(F.col("forecast").alias("__ma"))
    ch = mean_weekly_change(complete, n)
    tr = linear_trend_forecast(complete).select(F.col("forecast").alias("__tr"))
    return ma.crossJoin(ch).crossJoin(tr).select(
        billions_label(F.col("__ma")).alias("ma_label"),
        signed_percent_label(F.col("change_pct")).alias("change_label"),
        billions_label(F.col("__tr")).alias("trend_label"))


def forecast_summary(fact: DataFrame, n: int = WINDOW_WEEKS) -> DataFrame:
    """One row: next week, moving average, weekly change and trend of ``fact``."""
    complete = complete_weeks(weekly_totals(fact))
    ma = moving_average_forecast(complete, n).select("next_week", F.col("forecast").alias("ma_forecast"))
    ch = mean_weekly_change(complete, n)
    tr = linear_trend_forecast(complete).select(
        "slope", "intercept", F.col("forecast").alias("trend_forecast"))
    return ma.crossJoin(ch).crossJoin(tr)


def forecast_for_year(fact: DataFrame, year: int | None = None,
                      n: int = WINDOW_WEEKS) -> DataFrame:
    """The forecast over one calendar year only (default: the latest year)."""
    if year is None:
        chosen = fact.agg(F.max("year").cast("int").alias("__year"))
    else:
        chosen = fact.sparkSession.range(1).select(F.lit(year).cast("int").alias("__year"))
    # The chosen year is one row.
    rows = fact.join(F.broadcast(chosen), fact["year"] == chosen["__year"], "left_semi")
    summary = forecast_summary(rows, n)
    return chosen.crossJoin(summary).select(
        F.col("__year").alias("year"), "next_week", "ma_forecast", "change_pct",
        "slope", "intercept", "trend_forecast")


def trend_forecast_by_product(fact: DataFrame) -> DataFrame:
    """A least-squares weekly profit trend and projection per product.

    The per-product weekly table has at most 53 rows per product, so the
    trimming window per product is small whatever the fact's size.
    """
    keys = ("product",)
    weekly = weekly_totals(fact.where(F.col("product").isNotNull()), keys)
    w = Window.partitionBy("product").orderBy("week")
    inner = F.lag("week").over(w).isNotNull() & F.lead("week").over(w).isNotNull()
    flagged = weekly.withColumn("__in", inner)
    pw = F.when(F.col("__in"), F.col("week"))
    pp = F.when(F.col("__in"), F.col("profit"))
    fit = flagged.groupBy("product").agg(
        F.count(pw).alias("weeks"),
        F.regr_slope(pp, pw).alias("slope"),
        F.regr_intercept(pp, pw).alias("intercept"),
        (F.max(pw) + 1).cast("int").alias("next_week"))
    return fit.select(
        "product", "weeks", "slope", "intercept", "next_week",
        (F.col("intercept") + F.col("slope") * F.col("next_week")).alias("forecast")
    ).orderBy("product")


def forecast_backtest(fact: DataFrame, n: int = WINDOW_WEEKS) -> DataFrame:
    """What both forecasts would have said for past weeks, and how far off they were.

    Weeks are those of one year, by their Monday. The first and last week are
    left out as incomplete. Every forecast uses only earlier weeks, of which
    there must be at least ``n``. The windows run over one row per week.
    """
    weekly = (fact.groupBy(F.trunc("sale_date", "week").alias("week_start"))
              .agg(total(F.col("profit")).alias("actual")))
    w = Window.orderBy("week_start")
    inner = F.lag("week_start").over(w).isNotNull() & F.lead("week_start").over(w).isNotNull()
    weekly = weekly.withColumn("__inner", inner).where("__inner")
    before, latest = w.rowsBetween(Window.unboundedPreceding, -1), w.rowsBetween(-n, -1)
    # Weeks since 2000-01-03, a Monday.
    at = F.datediff("week_start", F.lit("2000-01-03").cast("date")) / 7
    weekly = weekly.withColumn("__at", at)
    line = (F.regr_intercept("actual", "__at").over(before)
            + F.regr_slope("actual", "__at").over(before) * F.col("__at"))
    methods = F.array(
        F.struct(F.lit("moving_average").alias("method"), F.avg("actual").over(latest).alias("forecast")),
        F.struct(F.lit("linear_trend").alias("method"), line.alias("forecast")))
    rows = (weekly.select("week_start", "actual", F.count("actual").over(before).alias("__before"),
                          methods.alias("m")).where(F.col("__before") >= n)
            .select("week_start", F.explode("m").alias("m"), "actual"))
    error = F.col("m.forecast") - F.col("actual")
    return rows.select("week_start", "m.method", "m.forecast", "actual", error.alias("error"),
                       F.when(F.col("actual") != 0, 100 * error / F.col("actual")).alias("error_pct")
                       ).orderBy("week_start", "method")
