"""Laws the results must satisfy, over the odd tables (nulls, repeated rows,
repeated keys), and checks of the queries that have no single right answer."""

import math

import pytest
from pyspark.sql import functions as F

from salesmart.plans import entrypoint_sql as S
from salesmart.plans import entrypoints as EP

from .compare import assert_same_rows
from .conftest import data_dir

ODD = "odd"


@pytest.fixture(scope="module")
def folder():
    return data_dir(ODD)


def test_clean_plus_rejected_is_every_line(spark, folder):
    sales = spark.read.parquet(f"{folder}/ventas.parquet").count()
    clean = EP.clean_sales(spark, folder).count()
    rejected = EP.rejected_sales(spark, folder)
    assert clean + rejected.count() == sales
    assert set(r[0] for r in rejected.select("reason").distinct().collect()) <= {
        "duplicate", "missing_customer", "missing_date", "missing_amount"}


def test_row_counts(spark, folder):
    rows = {r.table_name: r for r in EP.source_row_counts(spark, folder).collect()}
    assert all(r.rows_kept <= r.rows_read for r in rows.values())
    assert rows["fact"].rows_kept == rows["ventas"].rows_kept
    assert EP.denormalize_sales(spark, folder).count() == rows["ventas"].rows_kept


def test_duplicate_keys_law(spark, folder):
    dups = {r[0]: r[1] for r in EP.duplicate_dimension_keys(spark, folder)
            .groupBy("table_name").count().collect()}
    for table, key in (("clientes", "id"), ("ciudades", "id_ciudad"), ("sucursales", "id_sucursal")):
        df = spark.read.parquet(f"{folder}/{table}.parquet")
        distinct = df.select(key).distinct().count()
        assert dups.get(table, 0) == df.count() - distinct


def test_dimensions_are_keyed(spark, folder):
    cust = EP.clean_customers(spark, folder)
    assert cust.count() == cust.select("customer_id").distinct().count()
    segs = [r[0] for r in cust.select("segment").distinct().collect() if r[0] is not None]
    assert all(s == s.strip() and s == s.lower() for s in segs)


def test_rate_differential_averages_zero(spark, folder):
    fact = EP._fact(spark, folder)
    per_product = fact.where(F.col("rate_diff").isNotNull()).groupBy("product").agg(
        F.avg("rate_diff").alias("m")).collect()
    assert per_product and all(abs(r.m) < 1e-12 for r in per_product)
    means = {r.product: r.mean_rate for r in EP.product_rate_means(spark, folder).collect()}
    for r in fact.where(F.col("rate_diff").isNotNull()).limit(200).collect():
        assert r.rate_diff == pytest.approx(r.rate - means[r.product], abs=1e-12)


def test_reports_add_up(spark, folder):
    kpi = EP.kpi_summary(spark, folder).first()
    for rows in (EP.profit_by_region(spark, folder), EP.profit_by_month(spark, folder),
                 EP.profit_by_segment(spark, folder)):
        assert sum(r.profit for r in rows.collect()) == pytest.approx(kpi.profit, rel=1e-9)
    shares = [r.share for r in EP.band_distribution(spark, folder).collect()]
    assert sum(shares) == pytest.approx(1.0)
    strategic = {r.label: r.sales for r in EP.strategic_distribution(spark, folder).collect()}
    assert strategic.get("Estratégico", 0) == kpi.strategic_sales
    by_region = EP.kpi_by_region(spark, folder).collect()
    assert sum(r.strategic_sales for r in by_region) == kpi.strategic_sales


def _rank_error_ok(amounts, value, p):
    xs = sorted(amounts)
    target = p * (len(xs) - 1) + 1
    positions = [i + 1 for i, v in enumerate(xs) if v == value]
    return positions and min(abs(q - target) for q in positions) <= 0.001 * len(xs)


def test_approx_quartiles_within_rank_error(spark, folder):
    amounts = [r[0] for r in EP._fact(spark, folder).select("amount").collect()]
    q = EP.approx_amount_quartiles(spark, folder).first()
    assert _rank_error_ok(amounts, q.q1, 0.25) and _rank_error_ok(amounts, q.q3, 0.75)
    assert q.q1 <= q.q3
    f_amounts = [r[0] for r in EP.filtered_fact(spark, folder).select("amount").collect()]
    t = EP.approx_band_thresholds(spark, folder).first()
    truncated = [math.trunc(a) for a in f_amounts]
    assert _rank_error_ok(truncated, t.q1, 0.25) or _rank_error_ok(f_amounts, float(t.q1), 0.25) \
        or any(math.trunc(a) == t.q1 for a in f_amounts)
    assert t.q1 <= t.q3


def test_pages_agree_with_reports(spark, folder):
    page = EP.executive_summary_page(spark, folder)
    kpi = EP.kpi_summary(spark, folder).first()
    top = page.where("section = 'kpi'").first()
    assert top.profit == pytest.approx(kpi.profit) and top.strategic_sales == kpi.strategic_sales
    months = {int(r.key): r.profit for r in page.where("section = 'month'").collect()}
    assert months == pytest.approx({r.month: r.profit for r in EP.profit_by_month(spark, folder).collect()})
    geo = EP.geography_page(spark, folder)
    cities = {r.key: r.profit for r in geo.where("section = 'city'").collect()}
    assert cities == pytest.approx({r.city: r.profit for r in EP.profit_by_city(spark, folder).collect()})
    card = EP.branches_page(spark, folder).where("section = 'branch_manager'").count()
    assert card == EP.branch_scorecard(spark, folder).count()
    for name in ("products_page", "customers_page"):
        assert getattr(EP, name)(spark, folder).count() > 0
    fc = EP.forecast_page(spark, folder).collect()
    hist = [r for r in fc if r.kind == "Histórico"]
    assert len(hist) == EP.complete_weeks(spark, folder).count()


def test_forecast_laws(spark, folder):
    fitted = EP.fitted_trend(spark, folder).collect()
    assert abs(sum(r.profit - r.fitted for r in fitted)) <= 1e-6 * sum(abs(r.profit) for r in fitted)
    hist = EP.history_with_forecast(spark, folder).collect()
    weeks = [r.week for r in hist if r.kind == "Histórico"]
    proj = [r.week for r in hist if r.kind != "Histórico"]
    assert proj == [max(weeks) + 1]
    weekly = EP.weekly_totals(spark, folder).collect()
    assert sum(r.sales for r in weekly) == EP._fact(spark, folder).count()


def test_filter_domains_once_per_column(spark, folder):
    rows = EP.filter_domains(spark, folder).collect()
    assert len(rows) == len({(r.column_name, r.value) for r in rows})


@pytest.mark.parametrize("name", ["clean_sales", "clean_customers", "clean_cities",
                                  "clean_branches", "rejected_sales", "kpi_summary",
                                  "weekly_totals", "top_sales", "unmatched_sale_keys"])
def test_odd_tables_match_reference_sql(spark, duck, folder, name):
    actual = getattr(EP, name)(spark, folder).collect()
    expected = duck(ODD).sql(getattr(S, name.upper() + "_SQL")).fetchall()
    assert_same_rows(actual, expected)


def test_totals_do_not_depend_on_partitioning(spark):
    from salesmart.operators import reports as R
    fact = EP._fact(spark, data_dir("sf0.001"))
    one = R.kpi_summary(fact.repartition(1)).first()
    eight = R.kpi_summary(fact.repartition(8, "customer_id")).first()
    assert (one.profit, one.amount, one.strategic_sales) == (
        eight.profit, eight.amount, eight.strategic_sales)
    assert one.rate_pct == pytest.approx(eight.rate_pct, rel=1e-12)


def test_dashboard_sections_hold_their_reports(spark):
    folder = data_dir("sf0.001")
    rows = EP.refresh_dashboard(spark, folder).collect()
    assert len({tuple(r[:5]) for r in rows}) == len(rows)
    shown = {r.key1: r.value for r in rows if (r.page, r.section) == ("geography", "profit_by_region")}
    assert shown == {r.region: r.profit for r in EP.profit_by_region(spark, folder).collect()}
    best = [r.label for r in rows if r.section == "best_worst_month" and r.measure == "best_month"]
    assert best == [EP.best_worst_month(spark, folder).first().best_month]


def test_cleaning_needs_only_its_own_extract(spark):
    from salesmart.session import scratch_path
    folder = scratch_path(spark, "one-extract")
    spark.read.parquet(f"{data_dir('sf0.001')}/ciudades.parquet").write.parquet(f"{folder}/ciudades.parquet")
    assert EP.clean_cities(spark, folder).count() == EP.clean_cities(spark, data_dir("sf0.001")).count()


def test_published_mart_is_opened_not_rebuilt(spark, monkeypatch):
    from salesmart.plans import mart as M
    before = M.published_mart(spark, data_dir("sf0.001")).fact.inputFiles()
    monkeypatch.setattr(M, "build_sales_mart", None)
    assert M.published_mart(spark, data_dir("sf0.001")).fact.inputFiles() == before
