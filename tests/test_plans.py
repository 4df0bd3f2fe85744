"""Physical-plan properties that keep the jobs fast at scale."""

from salesmart.operators import clean as C
from salesmart.operators import reports as R
from salesmart.plans import entrypoints as EP
from salesmart.plans import pages as P
from salesmart.sources.tables import read_sources

from .conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_have_no_python_and_prune_the_scan(spark):
    f = EP.filtered_fact(spark, data_dir("sf0.001"))
    text = plan(R.profit_by_region(f))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "HashAggregate" in text
    assert "ReadSchema: struct<profit:double,segment:string,region:string,product_type:string>" in text
    assert "PushedFilters: [IsNotNull(region), IsNotNull(segment), IsNotNull(product_type)]" in text


def test_cleaning_has_one_python_stage_and_hash_dedup(spark):
    sources = read_sources(spark, data_dir("sf0.001"))
    text = plan(C.clean_sales(sources.sales))
    assert text.count("ArrowEvalPython") == 1
    assert "SortAggregate" not in text and "HashAggregate" in text
    assert "Window" not in text


def test_top_k_per_branch_limits_before_the_shuffle(spark):
    f = EP.filtered_fact(spark, data_dir("sf0.001"))
    text = plan(R.top_sales_per_branch(f))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_report_on_some_years_prunes_partitions(spark):
    from salesmart.plans.mart import filter_fact
    fact = EP._fact(spark, data_dir("sf0.001"))
    text = plan(R.profit_by_region(filter_fact(fact, years=[2024])))
    assert "PartitionFilters: [isnotnull(year" in text and "= 2024)]" in text


def test_dashboard_reads_the_sales_few_times(spark):
    folder = data_dir("sf0.001")
    # Two more passes write the grouped totals and the weeks.
    scans = [line for line in plan(EP.refresh_dashboard(spark, folder)).splitlines() if "FileScan" in line and "/salesmart-mart/" in line]
    assert 1 <= len(scans) <= 5


def test_a_page_sums_each_sale_once(spark):
    f = EP.filtered_fact(spark, data_dir("sf0.001"))
    # The lowest Expand lists the copies that it makes of each sale.
    copies = plan(P.geography_page(f)).split("Expand [[")[-1].split("]]")[0]
    assert "], [" not in copies


def test_dashboard_sections_equal_their_reports(spark):
    folder = data_dir("sf0.001")
    rows = EP.refresh_dashboard(spark, folder).collect()
    for section in {r.section for r in rows}:
        report = getattr(EP, section)(spark, folder)
        shown = {(r.measure, r.value if r.label is None else r.label) for r in rows if r.section == section}
        for row in report.collect():
            for name, value in row.asDict().items():
                if (name in {m for m, _ in shown}) and value is not None:
                    assert (name, float(value) if not isinstance(value, str) else value) in shown, (section, name, value)
