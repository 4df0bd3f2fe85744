"""Raw extracts read from headed Latin-1 CSV files give the same mart."""

import os

from salesmart.plans.mart import build_sales_mart
from salesmart.session import scratch_path
from salesmart.sources.tables import read_sources, with_file_line_numbers

from . import test_golden as G


def _write(folder, name, header, rows):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}.csv", "w", encoding="latin-1", errors="strict") as fh:
        fh.write(header + "\n")
        for r in rows:
            fh.write(",".join("" if v is None else str(v) for v in r) + "\n")


def _latin1_safe(rows):
    # The made-up mojibake is text that was UTF-8 read as Latin-1, so it
    # round-trips through a Latin-1 file byte for byte.
    return [tuple(v.encode("latin-1", "replace").decode("latin-1") if isinstance(v, str) else v
                  for v in r) for r in rows]


def test_csv_extracts_build_the_same_fact(spark):
    folder = scratch_path(spark, "csv-test").replace("file:", "")
    if not folder.startswith("/"):
        return
    _write(folder, "clientes", " ID ,Segmento,Cliente_Estrategico,Ciudad", _latin1_safe(G.CUSTOMERS))
    _write(folder, "ciudades", "id_ciudad,ciudad,departamento,region", _latin1_safe(G.CITIES))
    _write(folder, "sucursales", "id_sucursal,sucursal,ciudad,gerente", _latin1_safe(G.BRANCHES))
    _write(folder, "ventas", "id_cliente,fecha,producto,monto,ganancia,rentabilidad_tasa,"
           "sucursal_venta,lote", [(*r, "2024-03-10 02:17:00") for r in G.SALES])
    from_csv = build_sales_mart(read_sources(spark, folder, "csv")).fact
    cols = [c for c in from_csv.columns if c != "loaded_at"]
    sources = G.Sources(G._frame(spark, "ventas", G.SALES, True),
                        G._frame(spark, "clientes", G.CUSTOMERS, False),
                        G._frame(spark, "ciudades", G.CITIES, False),
                        G._frame(spark, "sucursales", G.BRANCHES, False))
    expected = build_sales_mart(sources).fact
    assert sorted(from_csv.select(cols).collect()) == sorted(expected.select(cols).collect())


def test_line_numbers_follow_file_order(spark):
    folder = scratch_path(spark, "csv-lines").replace("file:", "")
    if not folder.startswith("/"):
        return
    os.makedirs(folder)
    for part, start in (("a.csv", 0), ("b.csv", 5000)):
        with open(f"{folder}/{part}", "w") as fh:
            fh.write("v\n" + "".join(f"{start + i}\n" for i in range(5000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = spark.read.option("header", True).csv(folder)
        rows = with_file_line_numbers(df).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.nro_linea, int(r.v)) for r in rows) == [(i + 1, i) for i in range(10000)]


def test_quoted_line_breaks_and_whole_number_ids(spark):
    from salesmart.sources.tables import read_source_csv
    folder = scratch_path(spark, "csv-quoted")
    # Made-up lines: a product with a line break, ids written as decimals.
    spark.createDataFrame([('ID_Cliente ,Producto\n123.0,"two\nlines"\n7,cdt\n1.5,cdt',)], "value string") \
        .coalesce(1).write.text(folder)
    rows = read_source_csv(spark, folder, "ventas", quoted_line_breaks=True).collect()
    assert sorted((r.nro_linea, r.id_cliente, r.producto) for r in rows) == [
        (1, 123, "two\nlines"), (2, 7, "cdt"), (3, None, "cdt")]
