"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's (?U) flag makes \s match the Unicode White_Space property, which
# includes the no-break space that plain \s and trim() leave in place.
_EDGE_WS = r"(?U)^\s+|\s+$"
_ANY_WS = r"(?U)\s+"

# Seconds east of UTC of league local time, used to find a game's calendar day.
LOCAL_UTC_OFFSET_SECONDS = 9 * 3600


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove Unicode white space at both ends; inner white space stays."""
    return F.regexp_replace(col_of(c), _EDGE_WS, "")


def split_ws(c: str | Column) -> Column:
    """Split on runs of Unicode white space and drop empty pieces."""
    return F.filter(F.split(col_of(c), _ANY_WS), lambda t: t != "")


def is_blank_or_filler(c: str | Column) -> Column:
    """True for empty text, white space alone, or the U+3164 Hangul filler."""
    return F.regexp_replace(col_of(c), "(?U)[\\sㅤ]", "") == ""


def nan_to_null(c: str | Column) -> Column:
    x = col_of(c).cast("double")
    return F.when(~F.isnan(x), x)


def reciprocal(c: str | Column) -> Column:
    """1/x for a lower-is-better metric; null, NaN and zero give null."""
    x = nan_to_null(c)
    return F.when(x != 0, F.lit(1.0) / x)


def negate(c: str | Column) -> Column:
    """0 - x, so that zero stays 0.0 rather than -0.0; NaN gives null."""
    return F.lit(0.0) - nan_to_null(c)


def expand_season(c: str | Column) -> Column:
    """Two-digit season to four digits; idempotent and null-preserving."""
    x = col_of(c)
    return F.when(x < 100, x + 2000).otherwise(x)


def sha256_hex(c: str | Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of a string; null stays null."""
    return F.sha2(col_of(c), 256)


def local_game_date(ts: str | Column) -> Column:
    """Calendar date of a UTC instant in league local time (UTC+9).

    Computed from epoch microseconds, so the result does not depend on the
    session time zone.
    """
    micros = F.unix_micros(col_of(ts)) + F.lit(LOCAL_UTC_OFFSET_SECONDS * 1_000_000)
    days = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def leading_int(c: str | Column) -> Column:
    """Integer formed by all leading decimal digits; null when there are none."""
    digits = F.regexp_extract(col_of(c), r"^([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def strict_int(c: str | Column) -> Column:
    """Text that is an optionally signed run of digits, as an int; else null."""
    x = col_of(c)
    return F.when(x.rlike(r"^[+-]?[0-9]+$"), x.try_cast("int"))
