"""Entry points: each reads the four extracts from a folder and returns one
result table. ``folder`` holds ``ventas``, ``clientes``, ``ciudades`` and
``sucursales`` as Parquet.

Report entry points run on the filtered fact with the default filters
(sales with a region and a segment); forecasts run on the unfiltered fact.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import clean as C
from salesmart.operators import cubes as K
from salesmart.operators import customers as CU
from salesmart.operators import enrich as E
from salesmart.operators import forecast as FC
from salesmart.operators import history as H
from salesmart.operators import joins as J
from salesmart.operators import reports as R
from salesmart.operators.changes import mart_changes as changes
from salesmart.plans import mart as M
from salesmart.plans import pages as P
from salesmart.plans.nightly import NightlyRun
from salesmart.session import checkpoint_root, scratch_path
from salesmart.sources.tables import (BRANCHES, CITIES, CUSTOMERS, SALES, read_source,
                                      read_sources)


def _sources(spark: SparkSession, folder: str):
    return read_sources(spark, folder)


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return M.published_mart(spark, folder).fact


def _filtered(spark: SparkSession, folder: str) -> DataFrame:
    return M.filter_fact(M.with_month_names(_fact(spark, folder)))


def _complete_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return FC.complete_weeks(FC.weekly_totals(_fact(spark, folder)))


# Cleaning and joining.

def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_sales(read_source(spark, folder, SALES))


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_customers(read_source(spark, folder, CUSTOMERS)).select(*M.CUSTOMER_COLUMNS)


def clean_cities(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_cities(read_source(spark, folder, CITIES)).select(*M.CITY_COLUMNS)


def clean_branches(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_branches(read_source(spark, folder, BRANCHES)).select(*M.BRANCH_COLUMNS)


def denormalize_sales(spark: SparkSession, folder: str) -> DataFrame:
    return J.denormalize(clean_sales(spark, folder), clean_customers(spark, folder),
                         clean_cities(spark, folder), clean_branches(spark, folder)
                         ).select(*M.JOINED_COLUMNS)


def double_counted_sales(spark: SparkSession, folder: str) -> DataFrame:
    return C.double_counted_sales(M.materialize(clean_sales(spark, folder), "clean-sales"))


def repair_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    return C.repair_report(_sources(spark, folder).by_name())


def rejected_sales(spark: SparkSession, folder: str) -> DataFrame:
    return C.rejected_sales(
        None, M.materialize(C.prepare_sales(read_source(spark, folder, SALES)), "repaired-sales"))


def duplicate_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    s = _sources(spark, folder)
    return C.duplicate_dimension_keys(s.customers, s.cities, s.branches)


def unmatched_sale_keys(spark: SparkSession, folder: str) -> DataFrame:
    mart = M.published_mart(spark, folder)
    return J.unmatched_sale_keys(mart.fact, mart.customers, mart.cities, mart.branches)


def source_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return M.published_mart(spark, folder).row_counts


# Fact statistics.

def amount_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return E.amount_quartiles(_fact(spark, folder))


def approx_amount_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return E.approx_amount_quartiles(_fact(spark, folder))


def product_rate_means(spark: SparkSession, folder: str) -> DataFrame:
    return E.product_rate_means(_fact(spark, folder)).orderBy("product")


def filter_domains(spark: SparkSession, folder: str) -> DataFrame:
    return R.filter_domains(_fact(spark, folder))


def filtered_fact(spark: SparkSession, folder: str) -> DataFrame:
    return _filtered(spark, folder)


# Reports over the filtered fact.

def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.kpi_summary(_filtered(spark, folder))


def kpi_labels(spark: SparkSession, folder: str) -> DataFrame:
    return R.kpi_labels(R.kpi_summary(_filtered(spark, folder)))


def kpi_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return R.kpi_by_region(_filtered(spark, folder))


def profit_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return R.profit_by_month(_filtered(spark, folder))


def profit_by_product_type(spark: SparkSession, folder: str) -> DataFrame:
    return R.profit_by_product_type(_filtered(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_trend(_filtered(spark, folder))


def profit_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return R.profit_by_product(_filtered(spark, folder))


def rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return R.rate_by_product(_filtered(spark, folder))


def monthly_profit_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_profit_by_product(_filtered(spark, folder))


def band_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return R.band_thresholds(_filtered(spark, folder))


def approx_band_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_band_thresholds(_filtered(spark, folder))


def amount_by_type_and_band(spark: SparkSession, folder: str) -> DataFrame:
    return R.amount_by_type_and_band(_filtered(spark, folder))


def profit_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return R.profit_by_segment(_filtered(spark, folder))


def differential_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return R.differential_by_segment(_filtered(spark, folder))


def band_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return R.band_distribution(_filtered(spark, folder))


def strategic_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return R.strategic_distribution(_filtered(spark, folder))


def profit_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return R.profit_by_region(_filtered(spark, folder))


def profit_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return R.profit_by_department(_filtered(spark, folder))


def profit_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return R.profit_by_city(_filtered(spark, folder))


def profit_by_region_segment(spark: SparkSession, folder: str) -> DataFrame:
    return R.profit_by_region_segment(_filtered(spark, folder))


def rate_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    return R.rate_by_branch(_filtered(spark, folder))


def top_sales(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_sales(_filtered(spark, folder))


def top_sales_per_branch(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_sales_per_branch(_filtered(spark, folder))


def top_customers_by_profit(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_customers_by_profit(_filtered(spark, folder))


def branch_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return R.branch_scorecard(_filtered(spark, folder))


def best_worst_month(spark: SparkSession, folder: str) -> DataFrame:
    return R.best_worst_month(_filtered(spark, folder))


def profit_by_year_month(spark: SparkSession, folder: str) -> DataFrame:
    return R.profit_by_year_month(_filtered(spark, folder))


# Pages.

def executive_summary_page(spark: SparkSession, folder: str) -> DataFrame:
    return P.executive_summary_page(_filtered(spark, folder))


def products_page(spark: SparkSession, folder: str) -> DataFrame:
    return P.products_page(_filtered(spark, folder))


def customers_page(spark: SparkSession, folder: str) -> DataFrame:
    return P.customers_page(_filtered(spark, folder))


def geography_page(spark: SparkSession, folder: str) -> DataFrame:
    return P.geography_page(_filtered(spark, folder))


def branches_page(spark: SparkSession, folder: str) -> DataFrame:
    return P.branches_page(_filtered(spark, folder))


def forecast_page(spark: SparkSession, folder: str) -> DataFrame:
    return P.forecast_page(_fact(spark, folder))


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    fact = M.with_month_names(_fact(spark, folder))
    return P.dashboard(M.filter_fact(fact), fact)


# Forecasts over the unfiltered fact.

def weekly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return FC.weekly_totals(_fact(spark, folder)).orderBy("week")


def complete_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return _complete_weeks(spark, folder)


def recent_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return FC.recent_weeks(_complete_weeks(spark, folder))


def moving_average_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return FC.moving_average_forecast(_complete_weeks(spark, folder))


def mean_weekly_change(spark: SparkSession, folder: str) -> DataFrame:
    return FC.mean_weekly_change(_complete_weeks(spark, folder))


def linear_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return FC.linear_trend_forecast(_complete_weeks(spark, folder))


def fitted_trend(spark: SparkSession, folder: str) -> DataFrame:
    return FC.fitted_trend(_complete_weeks(spark, folder))


def history_with_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return FC.history_with_forecast(_complete_weeks(spark, folder))


def forecast_labels(spark: SparkSession, folder: str) -> DataFrame:
    return FC.forecast_labels(_complete_weeks(spark, folder))


def forecast_for_year(spark: SparkSession, folder: str) -> DataFrame:
    return FC.forecast_for_year(_fact(spark, folder))


def trend_forecast_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return FC.trend_forecast_by_product(_fact(spark, folder))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return FC.forecast_backtest(_fact(spark, folder))


# The batch job and its sinks. Outputs go to a stable folder per input
# folder under the session's shared checkpoint storage.

def _corrections(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/correcciones.parquet")


def _nightly(spark: SparkSession, folder: str) -> NightlyRun:
    """The nightly run's own ledger, fact and export for ``folder``."""
    key = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return NightlyRun(spark, f"{checkpoint_root(spark)}/salesmart-nightly/{key}", read_sources(spark, folder),
                      _corrections(spark, folder))


def apply_sale_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly run's fact, with all lines and corrections that landed so far."""
    return _nightly(spark, folder).fact()


def nightly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Take in what landed, publish the fact and its export, and return every report section."""
    return _nightly(spark, folder).refresh()


def sales_mart_as_of(spark: SparkSession, folder: str, as_of: dt.datetime = dt.datetime(2024, 6, 30, 23, 59, 59)) -> DataFrame:
    """The fact as it was known at a past time; the published one stays as it is."""
    sources = read_sources(spark, folder)
    landed = F.col("lote") <= F.lit(as_of.isoformat(" ")).cast("timestamp")
    lines = C.corrected_sales(sources.sales.where(landed), _corrections(spark, folder).where(landed))
    return M.build_sales_mart(replace(sources, sales=lines), scratch_path(spark, "as-of")).fact


def mart_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How the corrections change the published fact."""
    return changes(_fact(spark, folder), apply_sale_corrections(spark, folder))


def restated_months(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's profit as known at the end of each month in which something landed."""
    return H.restated_months(read_source(spark, folder, SALES), _corrections(spark, folder))


def band_limits_history(spark: SparkSession, folder: str) -> DataFrame:
    """The quartiles behind the amount bands after each landing."""
    return H.band_limits_history(read_source(spark, folder, SALES))


# Tables beside the mart that answer any choice of filters.

def _report_sales(mart: M.SalesMart) -> DataFrame:
    return M.filter_fact(M.with_month_names(mart.fact))


def build_report_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Totals for every combination of filter values."""
    return M.beside_mart(M.published_mart(spark, folder), "report_cube", lambda mart: K.report_cube(_report_sales(mart)))


def customers_by_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers for every combination of filter values, from stored sketches."""
    sketches = M.beside_mart(M.published_mart(spark, folder), "customer_sketches",
                             lambda mart: K.customer_sketches(_report_sales(mart)))
    return K.customers_by_filter(sketches)


# Customers.

def customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    return CU.customer_activity(clean_sales(spark, folder))


def next_product(spark: SparkSession, folder: str) -> DataFrame:
    return CU.next_product(clean_sales(spark, folder))


def customer_profit_classes(spark: SparkSession, folder: str) -> DataFrame:
    return CU.customer_profit_classes(clean_sales(spark, folder))


def build_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.plans.job import run_sales_mart_job
    return run_sales_mart_job(spark, folder).fact


def resume_sales_mart_build(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.plans.job import run_sales_mart_job
    return run_sales_mart_job(spark, folder, resume=True).fact


def export_mart_csv(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.plans.job import MART_TABLES, default_publish_root, run_sales_mart_job
    from salesmart.sources.exports import export_row_counts
    run_sales_mart_job(spark, folder, resume=True)
    return export_row_counts(spark, default_publish_root(spark, folder), list(MART_TABLES))


def read_fact_export(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.plans.job import default_publish_root, run_sales_mart_job
    from salesmart.sources.exports import read_fact_export as read_back
    run_sales_mart_job(spark, folder, resume=True)
    return read_back(spark, default_publish_root(spark, folder))
