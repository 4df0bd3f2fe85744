"""Every entry point with reference SQL returns the same rows as DuckDB."""

import re

import pytest

from salesmart.plans import entrypoint_sql as S
from salesmart.plans import entrypoints as EP

from .compare import assert_same_rows
from .conftest import data_dir

PAIRS = sorted(n[:-4].lower() for n in dir(S) if n.endswith("_SQL")
               and hasattr(EP, n[:-4].lower()))


@pytest.mark.parametrize("name", PAIRS)
def test_matches_reference_sql(spark, duck, name):
    sf = "sf0.001"
    actual = getattr(EP, name)(spark, data_dir(sf)).collect()
    expected = duck(sf).sql(getattr(S, name.upper() + "_SQL")).fetchall()
    assert_same_rows(actual, expected)


# Entry points whose rows equal a statement named for what it computes.
SAME_AS = {"build_sales_mart": "FACT_SQL", "resume_sales_mart_build": "FACT_SQL",
           "read_fact_export": "FACT_WITH_MONTH_NAMES_SQL"}


@pytest.mark.parametrize("name", sorted(SAME_AS))
def test_job_entry_points_match_reference_sql(spark, duck, name):
    sf = "sf0.001"
    actual = getattr(EP, name)(spark, data_dir(sf)).collect()
    expected = duck(sf).sql(getattr(S, SAME_AS[name])).fetchall()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", ["clean_sales", "denormalize_sales", "rejected_sales",
                                  "repair_text_columns", "kpi_summary", "weekly_totals",
                                  "branch_scorecard", "top_sales"])
def test_matches_reference_sql_larger(spark, duck, name):
    sf = "sf0.01"
    actual = getattr(EP, name)(spark, data_dir(sf)).collect()
    expected = duck(sf).sql(getattr(S, name.upper() + "_SQL")).fetchall()
    assert_same_rows(actual, expected)


def test_every_entry_point_has_reference_or_law_test():
    entry_points = set(re.findall(r"^def ([a-z][a-z_]*)\(spark",
                                  open(EP.__file__).read(), re.M))
    without_sql = entry_points - set(PAIRS) - set(SAME_AS)
    # These have no single right answer or no SQL form; tests/test_laws.py and tests/test_history.py cover them.
    assert without_sql <= {"approx_amount_quartiles", "approx_band_thresholds",
                           "executive_summary_page", "products_page", "customers_page",
                           "geography_page", "branches_page", "forecast_page",
                           "refresh_dashboard", "nightly_refresh", "restated_months"}
