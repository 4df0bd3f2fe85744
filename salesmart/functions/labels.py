"""Display labels: Spanish month names, money, percent and count labels.

Rounding follows the exact binary value with ties to even, which is what
``format_number`` does; its thousands separators are removed where a label
must not have them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month names for months 1 to 12.
MONTH_NAMES = ("Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio",
               "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre")


def month_name(month: Column) -> Column:
    """Spanish name of a month number; null outside 1-12."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return F.when(month.between(1, 12), F.element_at(names, month.cast("int")))


def fixed(value: Column, decimals: int) -> Column:
    """``value`` with exactly ``decimals`` decimals and no thousands separator."""
    return F.regexp_replace(F.format_number(value, decimals), ",", "")


def money_label(value: Column) -> Column:
    """'$x.xB' from 1e9 up, otherwise '$x.xM' (also for small or negative values)."""
    return F.when(value >= 1e9, F.concat(F.lit("$"), fixed(value / 1e9, 1), F.lit("B"))) \
        .otherwise(F.concat(F.lit("$"), fixed(value / 1e6, 1), F.lit("M")))


def billions_label(value: Column) -> Column:
    """'$x.xxB' (value / 1e9 with two decimals); null stays null."""
    return F.when(value.isNotNull(),
                  F.concat(F.lit("$"), fixed(value / 1e9, 2), F.lit("B")))


def percent_label(pct: Column) -> Column:
    """'x.xx%' with two decimals; a null value reads 'nan%'."""
    return F.coalesce(F.concat(fixed(pct, 2), F.lit("%")), F.lit("nan%"))


def signed_percent_label(pct: Column) -> Column:
    """'+x.xx%' or '-x.xx%'; null stays null."""
    text = fixed(pct, 2)
    return F.when(pct.isNotNull(),
                  F.concat(F.when(~text.startswith("-"), F.lit("+")).otherwise(F.lit("")),
                           text, F.lit("%")))


def count_label(value: Column) -> Column:
    """An integer with ',' between thousands."""
    return F.format_number(value, 0)


def short_percent_label(fraction: Column) -> Column:
    """fraction x 100 rounded to two decimals in shortest form with at least
    one decimal, then '%' ('12.5%', '5.0%'); null reads 'nan%'.

    The products are doubles, rounded as whole hundredths with ties to even.
    """
    text = fixed(F.rint(fraction * 100 * 100) / 100, 2)
    short = F.regexp_replace(text, r"(\.\d)0$", "$1")
    return F.coalesce(F.concat(short, F.lit("%")), F.lit("nan%"))
