"""Text cleaning: null tokens, repair of mis-decoded text, known fixes.

Repair undoes UTF-8 text that was read as Windows-1252 (``RodrÃ­guez`` for
``Rodríguez``). A value changes only when all its characters exist in
Windows-1252 and their bytes form valid UTF-8 that differs from the value; the
decoding is repeated until stable and the result is put in Unicode NFC.

The common case runs as native Spark expressions: ``translate`` maps the 27
Windows-1252 characters of bytes 0x80-0x9F to those code points, so the value
becomes Latin-1, and ``encode``/``try_validate_utf8`` decode its bytes as
UTF-8. A cheap pattern (a UTF-8 lead byte followed by a continuation byte, as
Windows-1252 characters) gates the decoding, since no other value can change.
Only values that after one native pass could still change, or that hold
characters beyond Latin-1 and the Windows-1252 set (where NFC could matter),
go to a vectorized pandas UDF, which applies the full rule.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Whole-field values that the extract reader treats as missing (exact match,
# no trimming).
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN",
    "-1.#QNAN",
)

# Windows-1252 characters of bytes 0x80-0x9F, in byte order, and their bytes.
# Bytes 0x81, 0x8D, 0x8F, 0x90 and 0x9D are undefined and stand for the
# control characters of the same number.
CP1252_HIGH_CHARS = "€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ"
CP1252_HIGH_BYTES = (0x80, 0x82, 0x83, 0x84, 0x85, 0x86, 0x87, 0x88, 0x89,
                     0x8A, 0x8B, 0x8C, 0x8E, 0x91, 0x92, 0x93, 0x94, 0x95,
                     0x96, 0x97, 0x98, 0x99, 0x9A, 0x9B, 0x9C, 0x9E, 0x9F)
CP1252_UNDEFINED_BYTES = (0x81, 0x8D, 0x8F, 0x90, 0x9D)

_AS_LATIN1 = "".join(chr(b) for b in CP1252_HIGH_BYTES)
_DEFINED_C1 = "".join(f"\\x{b:02X}" for b in CP1252_HIGH_BYTES)
# A value with any of these characters has no Windows-1252 encoding: a
# character beyond Latin-1 that is not one of the 27, or a C1 control that
# Windows-1252 uses for a printable character.
_NOT_CP1252 = f"[^\\x00-\\xFF{CP1252_HIGH_CHARS}]|[{_DEFINED_C1}]"
# After mapping the 27 characters above into Latin-1, a value holds only
# characters whose strings are already in NFC unless it has one beyond Latin-1.
_BEYOND_LATIN1 = "[^\\x00-\\xFF]"
# Decoding can change a value only if, read as Windows-1252 bytes, it has a
# UTF-8 lead byte (0xC2-0xF4) followed by a continuation byte (0x80-0xBF).
_MAY_DECODE = f"[\\xC2-\\xF4][\\x80-\\xBF{CP1252_HIGH_CHARS}]"

# Known corruptions fixed in every text value, applied in this order: a
# literal 'Bogot+a' and the pattern 'Rodri' + any one character + 'guez'.
KNOWN_FIXES = (
    ("literal", "Bogot+a", "Bogotá"),
    ("regex", "Rodri.guez", "Rodríguez"),
)

# White space removed around category values: every Unicode space and the
# ASCII controls that Python's str.strip() also removes.
_EDGE_SPACE = r"(?U)^[\s\p{Z}\x1C-\x1F]+|[\s\p{Z}\x1C-\x1F]+$"


def null_tokens(c: Column) -> Column:
    """The value, or null when the whole value is a null token."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def _decode_pass(c: Column) -> Column:
    """One Windows-1252 -> UTF-8 decoding pass; values that fail stay as they are."""
    latin1 = F.regexp_replace(F.translate(c, CP1252_HIGH_CHARS, _AS_LATIN1),
                              "[^\\x00-\\xFF]", "?")
    decoded = F.try_validate_utf8(F.encode(latin1, "ISO-8859-1").cast("string"))
    return F.when(~c.rlike(_NOT_CP1252) & decoded.isNotNull(), decoded).otherwise(c)


def _cp1252_bytes(value: str) -> bytes | None:
    out = bytearray()
    for ch in value:
        code = ord(ch)
        if code < 0x80 or 0xA0 <= code <= 0xFF or code in CP1252_UNDEFINED_BYTES:
            out.append(code)
        else:
            pos = CP1252_HIGH_CHARS.find(ch)
            if pos < 0:
                return None
            out.append(CP1252_HIGH_BYTES[pos])
    return bytes(out)


def repair_value(value: str | None) -> str | None:
    """Reference repair of one value, in plain Python."""
    if value is None:
        return None
    while True:
        raw = _cp1252_bytes(value)
        if raw is None:
            break
        try:
            decoded = raw.decode("utf-8")
        except UnicodeDecodeError:
            break
        if decoded == value:
            break
        value = decoded
    return unicodedata.normalize("NFC", value)


def _repair_series(values: pd.Series) -> pd.Series:
    return values.map(repair_value, na_action="ignore")


# Marked nondeterministic so that the optimizer evaluates it once where it is
# written instead of copying it into predicates it pushes down.
_repair_udf = F.pandas_udf(_repair_series, StringType()).asNondeterministic()


def _non_ascii(c: Column) -> Column:
    # More bytes than characters means some character is not ASCII; both
    # lengths come from the UTF-8 bytes without building a Java string.
    return F.octet_length(c) != F.length(c)


def repair_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Repair the given string columns (see the module docstring).

    The native pass and the routing flag are separate projections, so each
    reads a column instead of a copy of the previous expression.
    """
    if not columns:
        return df
    # Plain ASCII never changes, so every check starts with the cheap test.
    df = df.withColumns({c: F.when(_non_ascii(F.col(c)) & F.col(c).rlike(_MAY_DECODE),
                                   _decode_pass(F.col(c))).otherwise(F.col(c))
                         for c in columns})
    flags = {f"__repair_{i}": _non_ascii(F.col(c))
             & (F.translate(F.col(c), CP1252_HIGH_CHARS, _AS_LATIN1).rlike(_BEYOND_LATIN1)
                | F.col(c).rlike(_MAY_DECODE))
             for i, c in enumerate(columns)}
    df = df.withColumns(flags)
    fixed = {}
    for i, c in enumerate(columns):
        flag = F.col(f"__repair_{i}")
        fixed[c] = F.when(flag, _repair_udf(F.when(flag, F.col(c)))).otherwise(F.col(c))
    return df.withColumns(fixed).drop(*flags)


def apply_known_fixes(c: Column) -> Column:
    """Apply the known text corrections (KNOWN_FIXES) in order."""
    for kind, pattern, replacement in KNOWN_FIXES:
        if kind == "literal":
            c = F.replace(c, F.lit(pattern), F.lit(replacement))
        else:
            c = F.regexp_replace(c, pattern, replacement)
    return c


def strip_edge_space(c: Column) -> Column:
    """Remove Unicode white space (spaces, tabs, no-break spaces) at both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def _without_marks(values: pd.Series) -> pd.Series:
    return values.map(lambda v: "".join(c for c in unicodedata.normalize("NFD", v)
                                        if not unicodedata.category(c).startswith("M")),
                      na_action="ignore")


_without_marks_udf = F.pandas_udf(_without_marks, StringType())


def plain_spelling(c: Column) -> Column:
    """The text without accents, case and outer white space."""
    bare = F.when(_non_ascii(c), _without_marks_udf(F.when(_non_ascii(c), c))).otherwise(c)
    return strip_edge_space(F.lower(bare))


def prepare_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Null tokens to null, then repair, on the given text columns."""
    df = df.withColumns({c: null_tokens(F.col(c)) for c in columns})
    return repair_columns(df, columns)
