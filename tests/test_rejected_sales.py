"""The rejected sales lines, and how tables are read for large writes. All sales lines are made up for the test."""

import datetime as dt

from salesmart.operators.clean import clean_sales, prepare_sales, rejected_sales
from salesmart.plans.mart import materialize
from salesmart.session import scratch_path

LINE = ("nro_linea bigint, id_cliente bigint, fecha string, producto string, monto string, ganancia string, "
        "rentabilidad_tasa string, sucursal_venta bigint, lote timestamp")


def line(number, customer=1, date="1/2/2024", amount="100", day=1):
    return (number, customer, date, "cdt", amount, "5", "0.1", 10, dt.datetime(2024, 3, day))


def test_lines_missing_from_the_clean_sales_are_rejected_with_their_reason(spark):
    lines = prepare_sales(spark.createDataFrame([
        line(1), line(1), line(2, day=2), line(3, amount="100.0"),
        line(4, customer=None), line(4, customer=None), line(5, customer=None),
        line(6, date="?"), line(7, amount=None), line(8, amount=None)], LINE))
    clean = clean_sales(None, lines)
    found = sorted((r.line_no, r.loaded_at.day, r.reason) for r in rejected_sales(None, lines, clean).collect())
    assert found == [(1, 1, "duplicate"), (2, 2, "duplicate"), (4, 1, "duplicate"), (4, 1, "missing_customer"),
                     (5, 1, "duplicate"), (6, 1, "missing_date"), (7, 1, "missing_amount"), (8, 1, "duplicate")]


def test_a_task_of_a_large_write_reads_a_small_part_of_a_file(spark, monkeypatch):
    monkeypatch.setattr("salesmart.session.SPLIT_BYTES", 10_000, raising=False)
    path = scratch_path(spark, "text")
    spark.range(0, 20_000, 1, 1).selectExpr("cast(id as string)").write.text(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    table = materialize(spark.read.text(path), "parts")
    assert len(table.inputFiles()) > 9 and table.count() == 20_000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
