"""A small made-up set of dirty extracts with results worked out by hand.

Of the 11 sales, one repeats another, three are incomplete (no customer, an
impossible date, a junk amount); the 7 amounts left have quartiles 150 and
450. Customer 3 lives in an unknown city and customer 9 does not exist.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from salesmart.operators import forecast as FC
from salesmart.operators import reports as R
from salesmart.plans.mart import build_sales_mart, filter_fact, with_month_names
from salesmart.sources.tables import SOURCE_SCHEMAS, Sources

TS = datetime.datetime(2024, 3, 10, 2, 17)

# Made-up extract lines, including deliberately corrupted text.
CUSTOMERS = [(1, " Premium ", "1", 10), (2, "MASIVO", "", 20), (2, "otro", "1", 10),
             (3, "masivo", "0", 99)]
CITIES = [(10, "Bogot+a", "Cundinamarca", "Centro"), (20, "IbaguÃ©", "Tolima", "Sur"),
          (20, "Duplicada", "X", "X")]
BRANCHES = [(100, "Norte", 10, "Ana Rodri?guez"), (200, "Plaza", 20, "Luis Rodriguez"),
            (200, "Duplicada", 10, "X")]
SALES = [
    (1, "15/01/2024", "hipotecario", "100", "10", "0.10", 100),
    (1, "15/01/2024", "hipotecario", "100", "10", "0.10", 100),
    (2, "22/01/2024", "cdt", "200", "100", "0.02", 200),
    (1, "29/01/2024", "hipotecario", "300", "200", "0.20", 100),
    (2, "05/02/2024", "cdt", "400", "100", "0.04", 200),
    (3, "12/02/2024", "libranza", "500", "200", "0.05", 100),
    (9, "19/02/2024", "Libranza", "600", "300", "x", 999),
    (1, "26/02/2024", "cdt", "0", "NA", "0.06", 100),
    (None, "04/03/2024", "cdt", "50", "5", "0.01", 100),
    (1, "31/02/2024", "cdt", "50", "5", "0.01", 100),
    (1, "04/03/2024", "cdt", "abc", "5", "0.01", 100),
]


def _frame(spark, name, rows, line_first):
    cols = list(SOURCE_SCHEMAS[name])
    ddl = ", ".join(f"{c} {t}" for c, t in SOURCE_SCHEMAS[name].items())
    data = []
    for i, r in enumerate(rows, start=1):
        if name == "ventas":
            data.append((i, *r, TS))
        else:
            data.append((*r, i))
    return spark.createDataFrame(data, ddl).select(*cols)


@pytest.fixture(scope="module")
def mart(spark):
    sources = Sources(_frame(spark, "ventas", SALES, True),
                      _frame(spark, "clientes", CUSTOMERS, False),
                      _frame(spark, "ciudades", CITIES, False),
                      _frame(spark, "sucursales", BRANCHES, False))
    return build_sales_mart(sources)


@pytest.fixture(scope="module")
def f(mart):
    return filter_fact(with_month_names(mart.fact))


def test_fact_rows(mart):
    rows = {r["week"]: r for r in mart.fact.collect()}
    assert sorted(rows) == [3, 4, 5, 6, 7, 8, 9]
    assert rows[3]["segment"] == "premium" and rows[3]["strategic"] == 1
    assert rows[3]["city"] == "Bogotá" and rows[3]["manager"] == "Ana Rodríguez"
    assert rows[4]["city"] == "Ibagué" and rows[4]["manager"] == "Luis Rodriguez"
    assert rows[4]["segment"] == "masivo" and rows[4]["strategic"] == 0
    assert rows[7]["city"] is None and rows[8]["segment"] is None and rows[8]["strategic"] is None
    assert [rows[w]["product_type"] for w in range(3, 10)] == [
        "Crédito", "Inversión", "Crédito", "Inversión", "Crédito", "Inversión", "Inversión"]
    assert [rows[w]["amount_band"] for w in range(3, 10)] == [
        "Bajo", "Medio", "Medio", "Medio", "Alto", "Alto", None]
    diffs = [rows[w]["rate_diff"] for w in range(3, 10)]
    for got, want in zip(diffs, [-0.05, -0.02, 0.05, 0.0, 0.0, None, 0.02]):
        assert (got is None and want is None) or got == pytest.approx(want, abs=1e-12)
    assert rows[9]["profit"] is None and rows[8]["rate"] is None


def test_filter_defaults(f):
    assert f.count() == 5


def test_kpis(f):
    k = R.kpi_summary(f).first()
    assert (k.profit, k.amount, k.strategic_sales) == (410.0, 1000.0, 3)
    assert k.rate_pct == pytest.approx(8.4)
    assert R.kpi_labels(R.kpi_summary(f)).first().rate_label == "8.40%"


def test_reports(f):
    q = R.band_thresholds(f).first()
    assert (q.q1, q.q3) == (100, 300)
    assert {r.amount_band: r.sales for r in R.band_distribution(f).collect()} == {"Medio": 3, "Bajo": 1}
    assert {r.region: r.profit for r in R.profit_by_region(f).collect()} == {"Centro": 210.0, "Sur": 200.0}
    top = R.top_sales(f).collect()
    assert [r.line_no for r in top] == [4, 3, 5, 1, 8]
    assert [r.rate_label for r in top][:2] == ["20.0%", "2.0%"] and top[-1].profit is None
    card = {r.branch: r for r in R.branch_scorecard(f).collect()}
    assert (card["Norte"].profit, card["Norte"].amount, card["Norte"].sales) == (210.0, 400.0, 3)
    assert card["Norte"].rate == pytest.approx(0.12) and card["Norte"].rank == 1
    assert (card["Plaza"].profit, card["Plaza"].amount, card["Plaza"].sales) == (200.0, 600.0, 2)
    assert card["Plaza"].rate == pytest.approx(0.03)
    bw = R.best_worst_month(f).first()
    assert (bw.best_month, bw.best_profit, bw.worst_month, bw.worst_profit) == (
        "Enero", 310.0, "Febrero", 100.0)


def test_forecast(mart):
    complete = FC.complete_weeks(FC.weekly_totals(mart.fact))
    assert [(r.week, r.profit) for r in complete.collect()] == [
        (4, 100.0), (5, 200.0), (6, 100.0), (7, 200.0), (8, 300.0)]
    ma = FC.moving_average_forecast(complete).first()
    assert (ma.next_week, ma.weeks_used, ma.forecast) == (9, 4, 200.0)
    assert FC.mean_weekly_change(complete).first().change_pct == pytest.approx(100 / 3)
    fit = FC.linear_trend_forecast(complete).first()
    assert fit.slope == pytest.approx(40) and fit.intercept == pytest.approx(-60)
    assert (fit.next_week, fit.forecast) == (9, pytest.approx(300))
    labels = FC.forecast_labels(complete).first()
    assert labels.change_label == "+33.33%"


def test_three_weeks_leave_one(spark, mart):
    three = mart.fact.where(F.col("week").isin(3, 4, 5))
    complete = FC.complete_weeks(FC.weekly_totals(three))
    assert [r.week for r in complete.collect()] == [4]
    assert FC.moving_average_forecast(complete).first().forecast == 100.0
    assert FC.mean_weekly_change(complete).first().change_pct is None
    assert FC.linear_trend_forecast(complete).first().slope is None


def test_empty_filter(f):
    none = filter_fact(f, regions=[])
    assert none.count() == 0
    k = R.kpi_summary(none).first()
    assert (k.profit, k.amount, k.rate_pct, k.strategic_sales) == (0.0, 0.0, None, 0)
    assert R.best_worst_month(none).first().best_month is None
