"""Column functions against plain-Python statements of the same rules."""

import datetime
import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from salesmart.functions import labels as L
from salesmart.functions.parse import parse_day_first_date, parse_flag, parse_number
from salesmart.functions.text import (null_tokens, repair_columns, repair_value,
                                      strip_edge_space)


def column_of(spark, values, f):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", f(F.col("v")).alias("out")).collect()
    return [r["out"] for r in sorted(rows, key=lambda r: r["i"])]


def repaired(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = repair_columns(df, ["v"]).collect()
    return [r["v"] for r in sorted(rows, key=lambda r: r["i"])]


# Deliberately corrupted text, made up for the test.
MOJIBAKE = [
    ("RodrÃ\xadguez", "Rodríguez"), ("BogotÃ¡", "Bogotá"), ("IbaguÃ©", "Ibagué"),
    ("tarjeta crÃ©dito", "tarjeta crédito"), ("PeÃ±alisa", "Peñalisa"),
    ("â€™quoted", "’quoted"), ("RodrÃƒÂ\xadguez", "Rodríguez"),
]


def test_repair_examples(spark):
    values = [m for m, _ in MOJIBAKE] + ["Bogotá", "€5", None, "plain ascii", "Bogotá"]
    expected = [f for _, f in MOJIBAKE] + ["Bogotá", "€5", None, "plain ascii", "Bogotá"]
    assert repaired(spark, values) == expected


def test_repair_matches_python_rule_on_random_text(spark):
    rng = random.Random(7)
    pool = list("abcAZ ñéí€™’–Ã©Â\xad\x81\x8d") + ["Ã¡", "Ã±", "â€", "é", "中"]
    values = ["".join(rng.choice(pool) for _ in range(rng.randint(0, 8))) for _ in range(400)]
    values += [v.encode("utf-8").decode("cp1252", errors="ignore") for v in values[:100]]
    assert repaired(spark, values) == [repair_value(v) for v in values]


def test_repair_is_idempotent(spark):
    once = repaired(spark, [m for m, _ in MOJIBAKE])
    assert repaired(spark, once) == once


def test_repair_value_rule():
    assert repair_value("Ã©") == "é"
    assert repair_value("Ã") == "Ã"
    assert repair_value("x\x81") == "x\x81"
    assert repair_value("é") == unicodedata.normalize("NFC", "é")


def test_null_tokens(spark):
    values = ["NA", "N/A", "", "NaN", "null", "None", " NA", "na", "0", None]
    assert column_of(spark, values, null_tokens) == [None] * 6 + [" NA", "na", "0", None]


NUMBER = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)


def python_number(v):
    if v is None or not NUMBER.fullmatch(v):
        return None
    return float(v.strip(" \t\n\x0b\f\r"))


def test_parse_number_examples(spark):
    values = ["NA", "NaN", "1,5", "12d", "1e3", " 12 ", "-5.", "+.5", "1.52e6", "--", "-",
              "$1.500.000", "5.2%", "Infinity", "0x10", "1e", ".", "1.5.3", "1 5", None]
    expected = [None, None, None, None, 1000.0, 12.0, -5.0, 0.5, 1520000.0, None, None,
                None, None, None, None, None, None, None, None, None]
    assert column_of(spark, values, parse_number) == expected


def test_parse_number_matches_pattern_on_random_text(spark):
    rng = random.Random(3)
    pool = list("0123456789+-.eE \tdfx,%$aN")
    values = ["".join(rng.choice(pool) for _ in range(rng.randint(0, 7))) for _ in range(1500)]
    assert column_of(spark, values, parse_number) == [python_number(v) for v in values]


def test_parse_dates(spark):
    values = ["3/4/2024", "03/04/2024", " 3/4/2024\t", "31/02/2024", "29/02/2024",
              "29/02/2023", "2024-04-03", "14/09/2023 00:00:00", "3/4/24", "003/4/2024", None]
    d = datetime.date
    expected = [d(2024, 4, 3), d(2024, 4, 3), d(2024, 4, 3), None, d(2024, 2, 29), None,
                None, None, None, None, None]
    assert column_of(spark, values, parse_day_first_date) == expected


def test_parse_flag(spark):
    values = ["1", " 1", "1.0", "0.0", "0", "si", "", None, "NA", "2.9"]
    assert column_of(spark, values, parse_flag) == [1, 1, 1, 0, 0, 0, 0, 0, 0, 2]


def test_strip_edge_space(spark):
    values = [" \tpremium\xa0", "\xa0masivo \t", "pyme", " a b ", None]
    assert column_of(spark, values, strip_edge_space) == ["premium", "masivo", "pyme", "a b", None]


def labels_of(spark, values, f, kind="double"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    rows = df.select("i", f(F.col("v")).alias("out")).collect()
    return [r["out"] for r in sorted(rows, key=lambda r: r["i"])]


def test_money_labels(spark):
    values = [1e9, 999_999_999.0, 50_000.0, -50_000.0, 36_256_115_979.39, 0.0]
    assert labels_of(spark, values, L.money_label) == [
        "$1.0B", "$1000.0M", "$0.1M", "$-0.1M",
        "$36.3B", "$0.0M"]


def test_percent_labels(spark):
    assert labels_of(spark, [8.4, 0.125, 2.675, None], L.percent_label) == [
        "8.40%", "0.12%", "2.67%", "nan%"]
    assert labels_of(spark, [33.3333, -2.5, None], L.signed_percent_label) == [
        "+33.33%", "-2.50%", None]
    assert labels_of(spark, [0.125, 0.05, 0.0544, 0.07265, 0.00015, None], L.short_percent_label) == [
        "12.5%", "5.0%", "5.44%", "7.26%", "0.02%", "nan%"]
    assert labels_of(spark, [1.25e9, 0.0, None], L.billions_label) == ["$1.25B", "$0.00B", None]
    assert labels_of(spark, [12345, 7], L.count_label, "bigint") == ["12,345", "7"]


def test_month_names(spark):
    df = spark.range(0, 14).select(F.col("id").cast("int").alias("m"))
    got = [r[0] for r in df.orderBy("m").select(L.month_name(F.col("m"))).collect()]
    assert got == [None] + list(L.MONTH_NAMES) + [None]


@pytest.mark.parametrize("value,expected", [(0.125, "0.12"), (2.675, "2.67"), (1.005, "1.00")])
def test_rounding_uses_binary_value(spark, value, expected):
    assert labels_of(spark, [value], lambda c: L.fixed(c, 2)) == [expected]


def test_sums_keep_very_small_values(spark):
    from pyspark.sql import functions as F

    from salesmart.functions.aggregates import exact_sum, mean
    rows = [(1, 1e-11), (1, 2e-11), (2, 0.1), (2, 0.2), (3, None), (4, 1e30), (4, 1.5)]
    got = {r.k: (r.s, r.m) for r in spark.createDataFrame(rows, "k int, x double").groupBy("k")
           .agg(exact_sum(F.col("x")).alias("s"), mean(F.col("x")).alias("m")).collect()}
    assert abs(got[1][0] / 3e-11 - 1) < 1e-12 and abs(got[1][1] / 1.5e-11 - 1) < 1e-12
    assert got[2][0] == 0.3 and got[3] == (None, None) and got[4][0] == 1e30
