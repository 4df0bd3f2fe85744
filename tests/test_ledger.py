"""The sales ledger equals a full build after any division of the landings."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from salesmart.operators import clean as C
from salesmart.operators.enrich import amount_quartiles
from salesmart.operators.forecast import weekly_totals
from salesmart.plans.mart import build_sales_mart
from salesmart.sources.tables import Sources, read_sources

from .compare import assert_same_rows
from .conftest import data_dir


@pytest.fixture(scope="module")
def landed(spark):
    """What landed in the first months; each month is a period of the ledger."""
    folder = data_dir("sf0.001")
    sources, early = read_sources(spark, folder), F.col("lote") < "2023-07-01"
    return (replace(sources, sales=sources.sales.where(early)),
            spark.read.parquet(f"{folder}/correcciones.parquet").where(early))


def dimensions(sources):
    return C.clean_customers(sources.customers), C.clean_cities(sources.cities), C.clean_branches(sources.branches)


def full_build(sources, corrections, until):
    lines = C.corrected_sales(sources.sales.where(F.col("lote") <= until), corrections.where(F.col("lote") <= until))
    return build_sales_mart(Sources(lines, sources.customers, sources.cities, sources.branches))


def test_repeats_in_placed_lines_are_found_without_another_shuffle(spark, landed):
    lines = C.prepare_sales(landed[0].sales).withColumn("place", F.xxhash64(*C.SALE_FIELDS))
    found = C.clean_sales(None, lines.repartitionByRange("place"), ["place"])
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert_same_rows(found.collect(), C.clean_sales(landed[0].sales).collect())
