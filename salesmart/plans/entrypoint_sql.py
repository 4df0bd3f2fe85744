"""Reference SQL for the entry points, in DuckDB's dialect.

Each constant states, over the four extracts registered as views named
``ventas``, ``clientes``, ``ciudades`` and ``sucursales``, the rows the entry
point of the same name returns. The tests run them in DuckDB and compare.
The statements share one chain of common table expressions (cleaning,
joining, enrichment, filtering) built below from the same rules and word
lists as the Spark code.
"""

from __future__ import annotations

from salesmart.functions.labels import MONTH_NAMES
from salesmart.functions.text import (CP1252_HIGH_BYTES, CP1252_HIGH_CHARS,
                                      CP1252_UNDEFINED_BYTES, NULL_TOKENS)
from salesmart.operators.enrich import CREDIT_PRODUCTS

_SALE_TEXT = ["fecha", "producto", "monto", "ganancia", "rentabilidad_tasa"]
_SEVEN = ["id_cliente", "fecha", "producto", "monto", "ganancia", "rentabilidad_tasa",
          "sucursal_venta"]
_NUMBER = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
_DATE = r"\s*\d{1,2}/\d{1,2}/\d{4}\s*"
_WS = "' \t\n\x0b\x0c\r'"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _nulltok(c: str) -> str:
    tokens = ", ".join(_q(t) for t in NULL_TOKENS)
    return f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END"


def _byte_of(cp: str) -> str:
    specials = " ".join(f"WHEN {ord(ch)} THEN {b}"
                        for ch, b in zip(CP1252_HIGH_CHARS, CP1252_HIGH_BYTES))
    undefined = ", ".join(str(b) for b in CP1252_UNDEFINED_BYTES)
    return (f"CASE WHEN {cp} < 128 OR {cp} BETWEEN 160 AND 255 OR {cp} IN ({undefined}) "
            f"THEN {cp} ELSE CASE {cp} {specials} END END")


def _decode_once(c: str) -> str:
    codes = f"list_transform(string_split({c}, ''), lambda ch: {_byte_of('unicode(ch)')})"
    hexed = f"list_aggr(list_transform({codes}, lambda b: printf('%02X', b)), 'string_agg', '')"
    decoded = f"(CASE WHEN list_count({codes}) = length({c}) THEN try(decode(from_hex({hexed}))) END)"
    return f"CASE WHEN {decoded} IS NOT NULL AND {decoded} <> {c} THEN {decoded} ELSE {c} END"


def _repair_chain(prefix: str, source: str, keep: list[str], text: list[str],
                  passes: int = 3) -> list[str]:
    """CTEs that null-token, repair and NFC-normalize ``text`` columns."""
    ctes = [f"{prefix}0 AS (SELECT {', '.join(keep)}, "
            + ", ".join(f"{_nulltok(c)} AS {c}" for c in text) + f" FROM {source})"]
    for i in range(1, passes + 1):
        ctes.append(f"{prefix}{i} AS (SELECT {', '.join(keep)}, "
                    + ", ".join(f"{_decode_once(c)} AS {c}" for c in text)
                    + f" FROM {prefix}{i - 1})")
    ctes.append(f"{prefix} AS (SELECT {', '.join(keep)}, "
                + ", ".join(f"nfc_normalize({c}) AS {c}" for c in text)
                + f" FROM {prefix}{passes})")
    return ctes


def _fix(c: str) -> str:
    return f"regexp_replace(replace({c}, 'Bogot+a', 'Bogotá'), 'Rodri.guez', 'Rodríguez', 'g')"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_q(_NUMBER)}) THEN TRY_CAST(trim({c}, {_WS}) AS DOUBLE) END"


def _date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, {_q(_DATE)}) "
            f"THEN CAST(try_strptime(trim({c}, {_WS}), '%d/%m/%Y') AS DATE) END")


def _months() -> str:
    return "[" + ", ".join(_q(m) for m in MONTH_NAMES) + "]"


_CREDIT = ", ".join(_q(p) for p in CREDIT_PRODUCTS)
_SPACE_EDGES = r"^[\s\p{Z}\x1c-\x1f]+|[\s\p{Z}\x1c-\x1f]+$"

_CTES = (
    _repair_chain("rv", "ventas", ["nro_linea", "id_cliente", "sucursal_venta",
                                   "CAST(lote AS TIMESTAMP) AS lote"], _SALE_TEXT)
    + [
        "rv_keep AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "
        + ", ".join(_SEVEN) + " ORDER BY nro_linea) AS copy_no FROM rv))",
        "clean_sales AS (SELECT nro_linea AS line_no, lote AS loaded_at, id_cliente AS customer_id, "
        f"{_date('fecha')} AS sale_date, {_fix('producto')} AS product, "
        f"{_num('monto')} AS amount, {_num('ganancia')} AS profit, "
        f"{_num('rentabilidad_tasa')} AS rate, sucursal_venta AS branch_id "
        f"FROM rv_keep WHERE copy_no = 1 AND id_cliente IS NOT NULL "
        f"AND {_date('fecha')} IS NOT NULL AND {_num('monto')} IS NOT NULL)",
        "rejected_sales AS (SELECT nro_linea AS line_no, lote AS loaded_at, CASE "
        "WHEN copy_no > 1 THEN 'duplicate' WHEN id_cliente IS NULL THEN 'missing_customer' "
        f"WHEN {_date('fecha')} IS NULL THEN 'missing_date' "
        f"WHEN {_num('monto')} IS NULL THEN 'missing_amount' END AS reason FROM rv_keep)",
    ]
    + _repair_chain("rc", "clientes", ["id", "ciudad", "nro_linea"],
                    ["segmento", "cliente_estrategico"])
    + [
        "clean_customers AS (SELECT id AS customer_id, "
        f"{_fix(f'lower(regexp_replace(segmento, {_q(_SPACE_EDGES)}, {_q(chr(0))[:-2]}' + chr(39) + ', ' + chr(39) + 'g' + chr(39) + '))')} AS segment, "
        f"COALESCE(TRY_CAST(trunc({_num('cliente_estrategico')}) AS INTEGER), 0) AS strategic, "
        "ciudad AS city_id, nro_linea AS line_no FROM (SELECT *, row_number() OVER "
        "(PARTITION BY id ORDER BY nro_linea) AS k FROM rc) WHERE k = 1)",
    ]
    + _repair_chain("rci", "ciudades", ["id_ciudad", "nro_linea"],
                    ["ciudad", "departamento", "region"])
    + [
        f"clean_cities AS (SELECT id_ciudad AS city_id, {_fix('ciudad')} AS city, "
        f"{_fix('departamento')} AS department, {_fix('region')} AS region, "
        "nro_linea AS line_no FROM (SELECT *, row_number() OVER (PARTITION BY id_ciudad "
        "ORDER BY nro_linea) AS k FROM rci) WHERE k = 1)",
    ]
    + _repair_chain("rs", "sucursales", ["id_sucursal", "ciudad", "nro_linea"],
                    ["sucursal", "gerente"])
    + [
        f"clean_branches AS (SELECT id_sucursal AS branch_id, {_fix('sucursal')} AS branch, "
        f"ciudad AS branch_city_id, {_fix('gerente')} AS manager, nro_linea AS line_no "
        "FROM (SELECT *, row_number() OVER (PARTITION BY id_sucursal ORDER BY nro_linea) "
        "AS k FROM rs) WHERE k = 1)",
        "joined AS (SELECT s.*, c.segment, c.strategic, c.city_id, ci.city, ci.department, "
        "ci.region, b.branch, b.manager FROM clean_sales s "
        "LEFT JOIN clean_customers c ON s.customer_id IS NOT DISTINCT FROM c.customer_id "
        "LEFT JOIN clean_cities ci ON c.city_id IS NOT DISTINCT FROM ci.city_id "
        "LEFT JOIN clean_branches b ON s.branch_id IS NOT DISTINCT FROM b.branch_id)",
        "quartiles AS (SELECT quantile_cont(amount, 0.25) AS q1, "
        "quantile_cont(amount, 0.75) AS q3 FROM joined)",
        "product_means AS (SELECT product, count(*) AS sales, count(rate) AS rated_sales, "
        "avg(rate) AS mean_rate FROM joined WHERE product IS NOT NULL GROUP BY product)",
        "fact AS (SELECT j.*, CASE WHEN j.product IN (" + _CREDIT + ") THEN 'Crédito' "
        "ELSE 'Inversión' END AS product_type, CASE WHEN j.amount <= 0 THEN NULL "
        "WHEN j.amount <= q.q1 THEN 'Bajo' WHEN j.amount <= q.q3 THEN 'Medio' "
        "WHEN j.amount > q.q3 THEN 'Alto' END AS amount_band, j.rate - m.mean_rate AS rate_diff, "
        "CAST(year(j.sale_date) AS INTEGER) AS year, CAST(month(j.sale_date) AS INTEGER) AS month, "
        "CAST(quarter(j.sale_date) AS INTEGER) AS quarter, "
        "CAST(weekofyear(j.sale_date) AS INTEGER) AS week "
        "FROM joined j CROSS JOIN quartiles q LEFT JOIN product_means m ON j.product = m.product)",
        f"f AS (SELECT *, {_months()}[month] AS month_name FROM fact "
        "WHERE year IS NOT NULL AND region IS NOT NULL AND segment IS NOT NULL "
        "AND product_type IS NOT NULL)",
        "weekly AS (SELECT CAST(week AS INTEGER) AS week, count(*) AS sales, "
        "COALESCE(sum(profit), 0) AS profit, COALESCE(sum(amount), 0) AS amount "
        "FROM fact GROUP BY week)",
        "complete AS (SELECT * FROM weekly WHERE week > (SELECT min(week) FROM weekly) "
        "AND week < (SELECT max(week) FROM weekly))",
        "recent AS (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY week DESC) AS rn, "
        "count(*) OVER () AS m FROM complete) WHERE rn <= 4)",
        "fit AS (SELECT regr_slope(profit, week) AS slope, regr_intercept(profit, week) "
        "AS intercept, CAST(max(week) + 1 AS INTEGER) AS next_week FROM complete)",
    ]
)
_WITH = "WITH " + ",\n".join(_CTES) + "\n"


def _sql(select: str) -> str:
    return _WITH + select


CLEAN_SALES_SQL = _sql("SELECT * FROM clean_sales")
CLEAN_CUSTOMERS_SQL = _sql("SELECT * FROM clean_customers")
CLEAN_CITIES_SQL = _sql("SELECT * FROM clean_cities")
CLEAN_BRANCHES_SQL = _sql("SELECT * FROM clean_branches")
DENORMALIZE_SALES_SQL = _sql("SELECT * FROM joined")
REJECTED_SALES_SQL = _sql("SELECT * FROM rejected_sales WHERE reason IS NOT NULL")
SOURCE_ROW_COUNTS_SQL = _sql(
    "SELECT 'ventas' AS table_name, (SELECT count(*) FROM ventas) AS rows_read, "
    "(SELECT count(*) FROM clean_sales) AS rows_kept UNION ALL "
    "SELECT 'clientes', (SELECT count(*) FROM clientes), (SELECT count(*) FROM clean_customers) "
    "UNION ALL SELECT 'ciudades', (SELECT count(*) FROM ciudades), "
    "(SELECT count(*) FROM clean_cities) UNION ALL SELECT 'sucursales', "
    "(SELECT count(*) FROM sucursales), (SELECT count(*) FROM clean_branches) UNION ALL "
    "SELECT 'fact', (SELECT count(*) FROM fact), (SELECT count(*) FROM fact)")
DUPLICATE_DIMENSION_KEYS_SQL = (
    "SELECT 'clientes' AS table_name, id AS key_value, min(nro_linea) OVER (PARTITION BY id) "
    "AS kept_line, nro_linea AS dropped_line FROM clientes QUALIFY nro_linea > kept_line "
    "UNION ALL SELECT 'ciudades', id_ciudad, min(nro_linea) OVER (PARTITION BY id_ciudad) AS k, "
    "nro_linea FROM ciudades QUALIFY nro_linea > k "
    "UNION ALL SELECT 'sucursales', id_sucursal, min(nro_linea) OVER (PARTITION BY id_sucursal) "
    "AS k, nro_linea FROM sucursales QUALIFY nro_linea > k")
UNMATCHED_SALE_KEYS_SQL = _sql(
    "SELECT 'customer' AS kind, customer_id AS key_value, count(*) AS sales FROM clean_sales s "
    "WHERE NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id IS NOT DISTINCT FROM "
    "s.customer_id) GROUP BY customer_id UNION ALL "
    "SELECT 'city', c.city_id, count(*) FROM clean_sales s JOIN clean_customers c "
    "ON s.customer_id IS NOT DISTINCT FROM c.customer_id WHERE NOT EXISTS (SELECT 1 FROM "
    "clean_cities ci WHERE ci.city_id IS NOT DISTINCT FROM c.city_id) GROUP BY c.city_id "
    "UNION ALL SELECT 'branch', branch_id, count(*) FROM clean_sales s WHERE NOT EXISTS "
    "(SELECT 1 FROM clean_branches b WHERE b.branch_id IS NOT DISTINCT FROM s.branch_id) "
    "GROUP BY branch_id")
AMOUNT_QUARTILES_SQL = _sql("SELECT q1, q3 FROM quartiles")
PRODUCT_RATE_MEANS_SQL = _sql("SELECT * FROM product_means")
FILTERED_FACT_SQL = _sql("SELECT * FROM f")
KPI_SUMMARY_SQL = _sql(
    "SELECT COALESCE(sum(profit), 0) AS profit, COALESCE(sum(amount), 0) AS amount, "
    "avg(rate) * 100 AS rate_pct, CAST(COALESCE(sum(strategic), 0) AS BIGINT) "
    "AS strategic_sales FROM f")
KPI_BY_REGION_SQL = _sql(
    "SELECT region, COALESCE(sum(profit), 0) AS profit, COALESCE(sum(amount), 0) AS amount, "
    "avg(rate) * 100 AS rate_pct, CAST(COALESCE(sum(strategic), 0) AS BIGINT) "
    "AS strategic_sales FROM f GROUP BY region")


def _by(keys: str, measures: str, extra_where: str = "") -> str:
    where = " AND ".join(f"{k.strip()} IS NOT NULL" for k in keys.split(","))
    if extra_where:
        where += " AND " + extra_where
    return _sql(f"SELECT {keys}, {measures} FROM f WHERE {where} GROUP BY {keys}")


_PROFIT = "COALESCE(sum(profit), 0) AS profit"
PROFIT_BY_MONTH_SQL = _sql(
    f"SELECT month, any_value(month_name) AS month_name, {_PROFIT} FROM f GROUP BY month")
MONTHLY_TREND_SQL = _sql(
    f"SELECT month, any_value(month_name) AS month_name, {_PROFIT}, "
    "COALESCE(sum(amount), 0) AS amount FROM f GROUP BY month")
PROFIT_BY_YEAR_MONTH_SQL = _sql(
    f"SELECT year, month, any_value(month_name) AS month_name, {_PROFIT} FROM f "
    "GROUP BY year, month")
MONTHLY_PROFIT_BY_PRODUCT_SQL = _sql(
    f"SELECT month, any_value(month_name) AS month_name, product, {_PROFIT} FROM f "
    "WHERE product IS NOT NULL GROUP BY month, product")
PROFIT_BY_PRODUCT_TYPE_SQL = _sql(
    f"SELECT product_type, profit, profit / NULLIF(sum(profit) OVER (), 0) AS share FROM "
    f"(SELECT product_type, {_PROFIT} FROM f GROUP BY product_type)")
PROFIT_BY_PRODUCT_SQL = _by("product", _PROFIT)
RATE_BY_PRODUCT_SQL = _by("product", "avg(rate) AS rate, avg(rate) * 100 AS rate_pct")
AMOUNT_BY_TYPE_AND_BAND_SQL = _by("product_type, amount_band",
                                  "COALESCE(sum(amount), 0) AS amount")
PROFIT_BY_SEGMENT_SQL = _by("segment", _PROFIT)
DIFFERENTIAL_BY_SEGMENT_SQL = _by("segment",
                                  "avg(rate_diff) AS rate_diff, avg(rate_diff) * 100 AS diff_pct")
BAND_DISTRIBUTION_SQL = _sql(
    "SELECT amount_band, sales, sales / sum(sales) OVER () AS share FROM "
    "(SELECT amount_band, count(*) AS sales FROM f WHERE amount_band IS NOT NULL "
    "GROUP BY amount_band)")
STRATEGIC_DISTRIBUTION_SQL = _sql(
    "SELECT label, sales, sales / sum(sales) OVER () AS share FROM (SELECT CASE strategic "
    "WHEN 1 THEN 'Estratégico' WHEN 0 THEN 'No estratégico' END AS label, count(*) AS sales "
    "FROM f WHERE strategic IN (0, 1) GROUP BY label)")
PROFIT_BY_REGION_SQL = _by("region", _PROFIT)
PROFIT_BY_DEPARTMENT_SQL = _by("department", _PROFIT)
PROFIT_BY_CITY_SQL = _by("city", _PROFIT)
PROFIT_BY_REGION_SEGMENT_SQL = _by("region, segment", _PROFIT)
RATE_BY_BRANCH_SQL = _by("branch", "avg(rate) AS rate, avg(rate) * 100 AS rate_pct")
BAND_THRESHOLDS_SQL = _sql(
    "SELECT CAST(trunc(quantile_cont(amount, 0.25)) AS BIGINT) AS q1, "
    "CAST(trunc(quantile_cont(amount, 0.75)) AS BIGINT) AS q3 FROM f")
TOP_CUSTOMERS_BY_PROFIT_SQL = _sql(
    "SELECT CAST(row_number() OVER (ORDER BY profit DESC, customer_id) AS INTEGER) AS rank, * "
    f"FROM (SELECT customer_id, {_PROFIT}, count(*) AS sales, COALESCE(sum(amount), 0) AS amount "
    "FROM f WHERE customer_id IS NOT NULL GROUP BY customer_id) "
    "ORDER BY profit DESC, customer_id LIMIT 10")
BEST_WORST_MONTH_SQL = _sql(
    "SELECT arg_max(month_name, (profit, -month)) AS best_month, max(profit) AS best_profit, "
    "arg_min(month_name, (profit, month)) AS worst_month, min(profit) AS worst_profit FROM "
    f"(SELECT month, any_value(month_name) AS month_name, {_PROFIT} FROM f GROUP BY month)")
TOP_SALES_PER_BRANCH_SQL = _sql(
    "SELECT branch, CAST(rank AS INTEGER) AS rank, line_no, customer_id, product, amount, profit "
    "FROM (SELECT *, row_number() OVER (PARTITION BY branch ORDER BY profit DESC NULLS LAST, "
    "line_no) AS rank FROM f WHERE branch IS NOT NULL) WHERE rank <= 10")
FILTER_DOMAINS_SQL = _sql(
    "SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY "
    "num NULLS LAST, value) AS INTEGER) AS pos FROM (SELECT DISTINCT 'year' AS column_name, "
    "CAST(year AS VARCHAR) AS value, year AS num FROM fact WHERE year IS NOT NULL UNION "
    "SELECT DISTINCT 'region', region, NULL FROM fact WHERE region IS NOT NULL UNION "
    "SELECT DISTINCT 'segment', segment, NULL FROM fact WHERE segment IS NOT NULL UNION "
    "SELECT DISTINCT 'product_type', product_type, NULL FROM fact)")
WEEKLY_TOTALS_SQL = _sql("SELECT * FROM weekly")
COMPLETE_WEEKS_SQL = _sql("SELECT * FROM complete")
RECENT_WEEKS_SQL = _sql(
    "SELECT week, CAST(least(m, 4) - rn + 1 AS INTEGER) AS pos, sales, profit, amount FROM recent")
MOVING_AVERAGE_FORECAST_SQL = _sql(
    "SELECT (SELECT CAST(max(week) + 1 AS INTEGER) FROM complete) AS next_week, "
    "(SELECT count(*) FROM recent) AS weeks_used, (SELECT avg(profit) FROM recent) AS forecast")
MEAN_WEEKLY_CHANGE_SQL = _sql(
    "SELECT avg(CASE WHEN prev <> 0 THEN profit / prev - 1 END) * 100 AS change_pct FROM "
    "(SELECT profit, lag(profit) OVER (ORDER BY week) AS prev FROM recent)")
LINEAR_TREND_FORECAST_SQL = _sql(
    "SELECT slope, intercept, next_week, intercept + slope * next_week AS forecast FROM fit")
FITTED_TREND_SQL = _sql(
    "SELECT week, profit, intercept + slope * week AS fitted FROM complete CROSS JOIN fit")
HISTORY_WITH_FORECAST_SQL = _sql(
    "SELECT 'Histórico' AS kind, week, profit FROM complete UNION ALL "
    "SELECT 'Proyección (MA)', (SELECT CAST(max(week) + 1 AS INTEGER) FROM complete), "
    "(SELECT avg(profit) FROM recent) WHERE EXISTS (SELECT 1 FROM complete)")
TREND_FORECAST_BY_PRODUCT_SQL = _sql(
    "SELECT product, weeks, CASE WHEN weeks >= 2 THEN slope END AS slope, "
    "CASE WHEN weeks >= 2 THEN intercept END AS intercept, next_week, "
    "CASE WHEN weeks >= 2 THEN intercept + slope * next_week END AS forecast FROM ("
    "SELECT product, count(*) FILTER (WHERE inner_week) AS weeks, "
    "regr_slope(profit, week) FILTER (WHERE inner_week) AS slope, "
    "regr_intercept(profit, week) FILTER (WHERE inner_week) AS intercept, "
    "CAST(max(week) FILTER (WHERE inner_week) + 1 AS INTEGER) AS next_week "
    "FROM (SELECT product, week, profit, week > min(week) OVER (PARTITION BY product) AND "
    "week < max(week) OVER (PARTITION BY product) AS inner_week FROM (SELECT product, "
    "CAST(week AS INTEGER) AS week, COALESCE(sum(profit), 0) AS profit FROM fact "
    "WHERE product IS NOT NULL GROUP BY product, week)) GROUP BY product)")


def _money(v: str) -> str:
    return (f"CASE WHEN {v} >= 1e9 THEN '$' || format('{{:.1f}}', {v} / 1e9) || 'B' "
            f"ELSE '$' || format('{{:.1f}}', {v} / 1e6) || 'M' END")


def _short_pct(v: str) -> str:
    return (f"COALESCE(regexp_replace(format('{{:.2f}}', round_even({v} * 100 * 100, 0) / 100), '(\\.\\d)0$', '\\1') "
            f"|| '%', 'nan%')")


def _billions(v: str) -> str:
    return f"'$' || format('{{:.2f}}', {v} / 1e9) || 'B'"


KPI_LABELS_SQL = _sql(
    f"SELECT {_money('profit')} AS profit_label, {_money('amount')} AS amount_label, "
    "COALESCE(format('{:.2f}', rate_pct) || '%', 'nan%') AS rate_label, "
    "format('{:,}', strategic_sales) AS strategic_label FROM "
    "(SELECT COALESCE(sum(profit), 0) AS profit, COALESCE(sum(amount), 0) AS amount, "
    "avg(rate) * 100 AS rate_pct, CAST(COALESCE(sum(strategic), 0) AS BIGINT) "
    "AS strategic_sales FROM f)")
TOP_SALES_SQL = _sql(
    "SELECT CAST(row_number() OVER (ORDER BY profit DESC NULLS LAST, line_no) AS INTEGER) "
    "AS rank, line_no, customer_id, product, segment, amount, profit, "
    f"{_short_pct('rate')} AS rate_label FROM f "
    "ORDER BY profit DESC NULLS LAST, line_no LIMIT 10")
BRANCH_SCORECARD_SQL = _sql(
    "SELECT CAST(row_number() OVER (ORDER BY profit DESC, branch, manager) AS INTEGER) AS rank, "
    "branch, manager, profit, amount, sales, rate, "
    f"{_short_pct('rate')} AS rate_label FROM (SELECT branch, manager, {_PROFIT}, "
    "COALESCE(sum(amount), 0) AS amount, count(*) AS sales, "
    "CAST(sum(CAST(rate AS DECIMAL(28, 10))) AS DOUBLE) / count(rate) AS rate FROM f "
    "WHERE branch IS NOT NULL AND manager IS NOT NULL GROUP BY branch, manager)")
FORECAST_LABELS_SQL = _sql(
    f"SELECT {_billions('(SELECT avg(profit) FROM recent)')} AS ma_label, "
    "format('{:+.2f}', (SELECT avg(CASE WHEN prev <> 0 THEN profit / prev - 1 END) * 100 FROM "
    "(SELECT profit, lag(profit) OVER (ORDER BY week) AS prev FROM recent))) || '%' "
    "AS change_label, "
    f"{_billions('(SELECT intercept + slope * next_week FROM fit)')} AS trend_label")
FORECAST_FOR_YEAR_SQL = _sql(
    "SELECT y.year, CAST(max_week + 1 AS INTEGER) AS next_week, ma AS ma_forecast, "
    "change_pct, slope, intercept, intercept + slope * (max_week + 1) AS trend_forecast FROM "
    "(SELECT max(year) AS year FROM fact) y, LATERAL (SELECT max(week) AS max_week, "
    "regr_slope(profit, week) AS slope, regr_intercept(profit, week) AS intercept FROM "
    "(SELECT * FROM (SELECT week, COALESCE(sum(profit), 0) AS profit FROM fact "
    "WHERE year = y.year GROUP BY week) w QUALIFY week > min(week) OVER () AND "
    "week < max(week) OVER ())) fit, LATERAL (SELECT avg(profit) AS ma, "
    "avg(CASE WHEN prev <> 0 THEN profit / prev - 1 END) * 100 AS change_pct FROM "
    "(SELECT profit, lag(profit) OVER (ORDER BY week) AS prev FROM (SELECT week, profit FROM "
    "(SELECT week, COALESCE(sum(profit), 0) AS profit FROM fact WHERE year = y.year "
    "GROUP BY week) QUALIFY week > min(week) OVER () AND week < max(week) OVER () "
    "ORDER BY week DESC LIMIT 4))) r")


def _repair_report_sql() -> str:
    tables = {"ventas": _SALE_TEXT, "clientes": ["segmento", "cliente_estrategico"],
              "ciudades": ["ciudad", "departamento", "region"],
              "sucursales": ["sucursal", "gerente"]}
    ctes, parts = [], []
    for i, (table, cols) in enumerate(tables.items()):
        raw = [f"{c} AS raw_{c}" for c in cols]
        src = f"(SELECT nro_linea, {', '.join(raw)}, {', '.join(cols)} FROM {table})"
        chain = _repair_chain(f"t{i}_", src, ["nro_linea"] + [f"raw_{c}" for c in cols], cols)
        # Repair report compares the raw value, so null tokens are not mapped.
        chain[0] = (f"t{i}_0 AS (SELECT nro_linea, {', '.join('raw_' + c for c in cols)}, "
                    f"{', '.join(cols)} FROM {src})")
        ctes += chain
        for c in cols:
            parts.append(f"SELECT DISTINCT '{table}' AS table_name, nro_linea AS line_no, "
                         f"'{c}' AS column_name, raw_{c} AS raw, {c} AS repaired FROM t{i}_ "
                         f"WHERE raw_{c} IS DISTINCT FROM {c}")
    return "WITH " + ",\n".join(ctes) + "\n" + " UNION ALL ".join(parts)


REPAIR_TEXT_COLUMNS_SQL = _repair_report_sql()

FACT_SQL = _sql("SELECT * FROM fact")
FACT_WITH_MONTH_NAMES_SQL = _sql(f"SELECT *, {_months()}[month] AS month_name FROM fact")
EXPORT_MART_CSV_SQL = _sql(
    "SELECT 'hechos_ventas' AS table_name, (SELECT count(*) FROM fact) AS rows UNION ALL "
    "SELECT 'dim_clientes', (SELECT count(*) FROM clean_customers) UNION ALL "
    "SELECT 'dim_ciudades', (SELECT count(*) FROM clean_cities) UNION ALL "
    "SELECT 'dim_sucursales', (SELECT count(*) FROM clean_branches)")

DOUBLE_COUNTED_SALES_SQL = _sql(
    "SELECT line_no, first_line_no, customer_id, sale_date, product, amount, profit FROM ("
    "SELECT *, min(line_no) OVER (PARTITION BY customer_id, sale_date, amount, profit, rate, "
    f"branch_id, regexp_replace(lower(strip_accents(product)), {_q(_SPACE_EDGES)}, '', 'g')) "
    "AS first_line_no FROM clean_sales) WHERE line_no > first_line_no")

# The fact over the sales lines with their newest corrections in place.
_CORRECTED = ", ".join(f"CASE WHEN c.linea_corregida IS NULL THEN v.{x} ELSE c.{x} END AS {x}"
                       for x in _SEVEN)
APPLY_SALE_CORRECTIONS_SQL = (
    "WITH newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY linea_corregida "
    "ORDER BY lote DESC, nro_linea DESC) AS k FROM correcciones) WHERE k = 1), "
    f"corrected AS (SELECT v.nro_linea, v.lote, {_CORRECTED} FROM ventas v "
    "LEFT JOIN newest c ON v.nro_linea = c.linea_corregida), "
    + FACT_SQL.removeprefix("WITH ").replace("FROM ventas", "FROM corrected"))

FORECAST_BACKTEST_SQL = _sql(
    "SELECT week_start, method, forecast, actual, forecast - actual AS error, "
    "CASE WHEN actual <> 0 THEN 100 * (forecast - actual) / actual END AS error_pct FROM ("
    "SELECT *, unnest(['moving_average', 'linear_trend']) AS method, "
    "unnest([latest, intercept + slope * nth]) AS forecast FROM ("
    "SELECT *, count(*) OVER past AS earlier, regr_slope(actual, nth) OVER past AS slope, "
    "regr_intercept(actual, nth) OVER past AS intercept, "
    "avg(actual) OVER (ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS latest "
    "FROM (SELECT *, (week_start - DATE '2000-01-03') / 7 AS nth, lag(week_start) OVER o AS a, "
    "lead(week_start) OVER o AS b FROM (SELECT CAST(date_trunc('week', sale_date) AS DATE) "
    "AS week_start, COALESCE(sum(profit), 0) AS actual FROM fact GROUP BY 1) "
    "WINDOW o AS (ORDER BY week_start)) WHERE a IS NOT NULL AND b IS NOT NULL "
    "WINDOW past AS (ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) "
    "WHERE earlier >= 4)")

# The fact as known at the end of June 2024: later landings don't exist yet.
SALES_MART_AS_OF_SQL = (
    "WITH known AS (SELECT * FROM correcciones WHERE lote <= TIMESTAMP '2024-06-30 23:59:59'), "
    "landed AS (SELECT * FROM ventas WHERE lote <= TIMESTAMP '2024-06-30 23:59:59'), "
    + APPLY_SALE_CORRECTIONS_SQL.removeprefix("WITH ").replace("FROM correcciones", "FROM known")
    .replace("FROM ventas v", "FROM landed v"))

_COMPARED = ["loaded_at", "customer_id", "sale_date", "product", "amount", "profit", "rate", "branch_id",
             "segment", "strategic", "city_id", "city", "department", "region", "branch", "manager",
             "product_type", "amount_band", "year", "month", "quarter", "week"]
_DIFFERING = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _COMPARED)
MART_CHANGES_SQL = (
    f"WITH old_fact AS ({FACT_SQL}), new_fact AS ({APPLY_SALE_CORRECTIONS_SQL}) "
    "SELECT line_no, change, CASE WHEN change = 'changed' THEN columns ELSE [] END AS changed_columns, "
    "profit_before, profit_after FROM (SELECT COALESCE(o.line_no, n.line_no) AS line_no, "
    "CASE WHEN n.line_no IS NULL THEN 'removed' WHEN o.line_no IS NULL THEN 'added' ELSE 'changed' END AS change, "
    f"list_filter([{_DIFFERING}], lambda x: x IS NOT NULL) AS columns, o.profit AS profit_before, "
    "n.profit AS profit_after FROM old_fact o FULL JOIN new_fact n ON o.line_no = n.line_no) WHERE len(columns) > 0")

BUILD_REPORT_CUBE_SQL = _sql(
    "SELECT year, month, region, segment, product_type, count(*) AS sales, COALESCE(sum(profit), 0) AS profit, "
    "COALESCE(sum(amount), 0) AS amount, count(rate) AS rated_sales, COALESCE(sum(rate), 0) AS rate_sum, "
    "CAST(COALESCE(sum(strategic), 0) AS BIGINT) AS strategic_sales FROM f "
    "GROUP BY CUBE (year, month, region, segment, product_type)")
# Exact; the stored sketches come within a few percent.
CUSTOMERS_BY_FILTER_SQL = _sql(
    "SELECT year, region, segment, product_type, count(DISTINCT customer_id) AS customers, "
    "count(DISTINCT CASE WHEN strategic = 1 THEN customer_id END) AS strategic_customers FROM f "
    "GROUP BY CUBE (year, region, segment, product_type)")

CUSTOMER_ACTIVITY_SQL = _sql(
    "SELECT DISTINCT customer_id, sale_date, count(*) OVER now AS sales, COALESCE(sum(amount) OVER now, 0) AS amount, "
    "COALESCE(sum(profit) OVER now, 0) AS profit, count(*) OVER past AS previous_sales, "
    "COALESCE(sum(amount) OVER past, 0) AS previous_amount FROM clean_sales WINDOW "
    "now AS (PARTITION BY customer_id ORDER BY sale_date RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW), "
    "past AS (PARTITION BY customer_id ORDER BY sale_date RANGE BETWEEN INTERVAL 179 DAYS PRECEDING "
    "AND INTERVAL 90 DAYS PRECEDING)")
NEXT_PRODUCT_SQL = _sql(
    "SELECT a.product, b.product AS next_product, count(*) AS times, count(DISTINCT customer_id) AS customers, "
    "count(*) / any_value(p.n) AS share FROM (SELECT *, (SELECT min(sale_date) FROM bought l WHERE "
    "l.customer_id = x.customer_id AND l.sale_date > x.sale_date) AS next_date FROM bought x) a "
    "JOIN bought b USING (customer_id) JOIN (SELECT product, count(*) AS n FROM bought GROUP BY product) p "
    "ON p.product = a.product WHERE b.sale_date = next_date AND next_date <= a.sale_date + 90 GROUP BY ALL").replace(
    "SELECT a.product,", ", bought AS (SELECT DISTINCT customer_id, sale_date, product FROM clean_sales "
    "WHERE product IS NOT NULL) SELECT a.product,", 1)
CUSTOMER_PROFIT_CLASSES_SQL = _sql(
    "SELECT *, CASE WHEN profit > 0 AND share_above < 0.8 THEN 'A' WHEN profit > 0 AND share_above < 0.95 THEN 'B' "
    "ELSE 'C' END AS class FROM (SELECT customer_id, profit, rank() OVER (ORDER BY profit DESC) AS rank, "
    "COALESCE(sum(greatest(profit, 0)) OVER (ORDER BY profit DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW "
    "EXCLUDE GROUP), 0) / nullif(sum(greatest(profit, 0)) OVER (), 0) AS share_above FROM (SELECT customer_id, "
    "round(COALESCE(sum(profit), 0), 2) AS profit FROM clean_sales GROUP BY customer_id))")

BAND_LIMITS_HISTORY_SQL = _sql(
    "SELECT l.lote AS landed_at, count(amount) AS sales, quantile_cont(amount, 0.25) AS q1, "
    "quantile_cont(amount, 0.75) AS q3 FROM (SELECT DISTINCT CAST(lote AS TIMESTAMP) AS lote FROM ventas) l LEFT JOIN "
    f"(SELECT min(lote) AS lote, {_num('monto')} AS amount FROM rv WHERE id_cliente IS NOT NULL "
    f"AND {_date('fecha')} IS NOT NULL AND {_num('monto')} IS NOT NULL GROUP BY {', '.join(_SEVEN)}) s "
    "ON s.lote <= l.lote GROUP BY l.lote")
