"""Figures of earlier times, nightly runs and stored tables against direct computation."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from salesmart.operators import cubes as K
from salesmart.operators import reports as R
from salesmart.plans import entrypoints as EP
from salesmart.plans.mart import filter_fact
from salesmart.sources.tables import read_sources
from .conftest import data_dir

FOLDER = "sf0.001"


def test_restated_months_equal_the_fact_at_each_close(spark):
    rows = EP.restated_months(spark, data_dir(FOLDER)).collect()
    known = {(r.close_date, r.year, r.month): (r.sales, r.profit) for r in rows}
    closes = sorted({r.close_date for r in rows})
    for close in (closes[5], closes[-1]):
        end = dt.datetime.combine(close, dt.time.max)
        fact = EP.sales_mart_as_of(spark, data_dir(FOLDER), end)
        wanted = {(close, r.year, r.month): (r.sales, pytest.approx(r.profit, abs=0.006))
                  for r in fact.groupBy("year", "month").agg(F.count("*").alias("sales"), F.coalesce(F.sum("profit"), F.lit(0.0)).alias("profit")).collect()}
        assert {k: v for k, v in known.items() if k[0] == close} == wanted
    for r in rows:
        before = [c for c in closes if c < r.close_date][-1:]
        earlier = known.get((before[0], r.year, r.month), (0, 0.0))[1] if before else 0.0
        assert r.profit_change == pytest.approx(r.profit - earlier, abs=0.001)


@pytest.fixture(scope="module")
def landed(spark):
    folder = data_dir(FOLDER)
    return read_sources(spark, folder), spark.read.parquet(f"{folder}/correcciones.parquet")


@pytest.mark.parametrize("filters", [{}, {"regions": ["Norte", "Sur"]}, {"years": [2024], "segments": ["premium", "pyme"]}, {"regions": []}])
def test_stored_tables_answer_any_filters(spark, filters):
    folder = data_dir(FOLDER)
    f = filter_fact(EP.filtered_fact(spark, folder), **filters)
    by_column = {name.removesuffix("s"): values for name, values in filters.items()}
    found = {(r.section, r.key): r for r in K.summary_from_cube(EP.build_report_cube(spark, folder), **by_column).collect()}
    kpi, top = R.kpi_summary(f).first(), found["kpi", None]
    assert (top.profit, top.amount, top.strategic_sales) == (pytest.approx(kpi.profit), pytest.approx(kpi.amount), kpi.strategic_sales)
    assert top.rate is None if kpi.rate_pct is None else math.isclose(top.rate * 100, kpi.rate_pct)
    assert {int(k): pytest.approx(r.profit) for (s, k), r in found.items() if s == "month"} == {
        r.month: r.profit for r in R.profit_by_month(f).collect()}
    assert {k: pytest.approx(r.profit) for (s, k), r in found.items() if s == "product_type"} == {
        r.product_type: r.profit for r in R.profit_by_product_type(f).collect()}
    sketches = K.customer_sketches(EP.filtered_fact(spark, folder))
    exact = f.select("customer_id").distinct().count()
    assert abs(K.count_customers(sketches, **by_column).first().customers - exact) <= max(1, 0.05 * exact)
