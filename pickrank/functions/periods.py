"""Month keys as columns: validation, arithmetic, spines and archive urls.

Periods are zero-padded ``YYYY-MM`` strings, so text order is time order.
Arithmetic goes through a month index, ``year * 12 + month - 1``.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_FLOOR_YEAR = 2022

# A well-formed period: exactly four ASCII digits, '-', a month 01 to 12.
# '\z' rather than '$': Java's '$' also matches before a final newline.
WELL_FORMED_PERIOD = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


# Partition of rows whose period is no month.
OTHER_PARTITION = "other"


def _unicode_digits() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit, and its ASCII equivalent.

    Built by rule from the character database, so a typed year in
    full-width or Arabic-Indic digits reads like its ASCII spelling.
    """
    src, dst = [], []
    for code in range(0x80, sys.maxunicode + 1):
        ch = chr(code)
        value = unicodedata.decimal(ch, None)
        if value is not None:
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


def _whitespace_class() -> str:
    """A regex class of every character Python's ``str.strip`` removes."""
    codes = [c for c in range(sys.maxunicode + 1) if chr(c).isspace()]
    return "[" + "".join(f"\\x{{{c:X}}}" for c in codes) + "]"


_DIGITS_FROM, _DIGITS_TO = _unicode_digits()
_WS = _whitespace_class()
_INT = f"{_WS}*\\+?[0-9]+{_WS}*"
_YEAR_ONLY = f"^{_INT}\\z"
_YEAR_MONTH = f"^{_INT}-{_INT}\\z"
_FIRST_DIGITS = f"^{_WS}*\\+?([0-9]+)"
_SECOND_DIGITS = f"-{_WS}*\\+?([0-9]+){_WS}*\\z"


def is_well_formed(period: Column) -> Column:
    """True when the period is exactly ``YYYY-MM`` with a month 01 to 12."""
    return F.coalesce(period.rlike(WELL_FORMED_PERIOD), F.lit(False))


def month_partition(period: Column) -> Column:
    """The partition a row is stored under: its month, or 'other' if the period is none."""
    return F.when(is_well_formed(period), period).otherwise(F.lit(OTHER_PARTITION))


def month_index(period: Column) -> Column:
    """``year * 12 + month - 1`` of a well-formed period, else NULL."""
    year = F.substring(period, 1, 4).try_cast("long")
    month = F.substring(period, 6, 2).try_cast("long")
    return F.when(is_well_formed(period), year * 12 + month - 1)


def period_from_index(index: Column) -> Column:
    """The ``YYYY-MM`` text of a month index."""
    return F.format_string("%04d-%02d", F.floor(index / 12), index % 12 + 1)


def period_of(ts: Column) -> Column:
    """Zero-padded UTC month of an instant (session time zone is UTC)."""
    return F.date_format(ts, "yyyy-MM")


def month_index_of(ts: Column) -> Column:
    """Month index of an instant's UTC month."""
    return (F.year(ts) * 12 + F.month(ts) - 1).cast("long")


def months_between_inclusive(start_index: Column, end_index: Column) -> Column:
    """Array of month indexes from start to end, both included; empty if start > end."""
    return F.when(start_index <= end_index, F.sequence(start_index, end_index)).otherwise(
        F.array().cast("array<long>"))


def parse_period(spec: Column, as_of: Column, floor_year: int = DEFAULT_FLOOR_YEAR) -> Column:
    """Validate a typed history spec into ``struct(period, error)``.

    ``all`` gives the floor year's January. Otherwise the first failing rule
    sets the error and leaves the period NULL:

    * ``bad_format``: a spec holding '-' must be two integers around one '-';
      any other spec one integer, its month then being 1. An integer is
      optional whitespace, an optional '+', and decimal digits of any script.
    * ``bad_month``: month outside 1..12.
    * ``too_early``: year below the floor.
    * ``future``: after the UTC month of ``as_of``.

    A NULL spec gives NULL for both fields.
    """
    ascii_spec = F.translate(spec, _DIGITS_FROM, _DIGITS_TO)
    has_dash = F.instr(spec, "-") > 0
    well_shaped = F.when(has_dash, ascii_spec.rlike(_YEAR_MONTH)).otherwise(
        ascii_spec.rlike(_YEAR_ONLY))
    year = F.regexp_extract(ascii_spec, _FIRST_DIGITS, 1).try_cast("long")
    month = F.when(has_dash, F.regexp_extract(ascii_spec, _SECOND_DIGITS, 1).try_cast("long")
                   ).otherwise(F.lit(1).cast("long"))
    # A digit run too long for a long is a huge number: a bad month, or a future year.
    month_ok = month.isNotNull() & (month >= 1) & (month <= 12)
    too_early = year.isNotNull() & (year < floor_year)
    now_index = month_index_of(as_of)
    future = year.isNull() | ((year * 12 + month - 1) > now_index)
    error = (
        F.when(spec.isNull(), F.lit(None).cast("string"))
        .when(spec == "all", F.lit(None).cast("string"))
        .when(~well_shaped, F.lit("bad_format"))
        .when(~month_ok, F.lit("bad_month"))
        .when(too_early, F.lit("too_early"))
        .when(future, F.lit("future"))
    )
    period = (
        F.when(spec.isNull(), F.lit(None).cast("string"))
        .when(spec == "all", F.lit(f"{floor_year:04d}-01"))
        .when(error.isNull(), F.format_string("%d-%02d", year, month))
    )
    return F.struct(period.alias("period"), error.alias("error"))


def url_base(url: Column) -> Column:
    """Site base of a ballot url: the part before '/historico/', without trailing '/'."""
    before = F.when(F.instr(url, "/historico/") > 0,
                    F.substring_index(url, "/historico/", 1)).otherwise(url)
    return F.regexp_replace(before, "/+\\z", "")


def strip_trailing_slashes(url: Column) -> Column:
    """The url with every trailing '/' removed."""
    return F.regexp_replace(url, "/+\\z", "")


def archive_url(base: Column, period: Column) -> Column:
    """``BASE/historico/M/YYYY`` for a period, with the month unpadded."""
    year = F.substring(period, 1, 4)
    month = F.substring(period, 6, 2).try_cast("int").cast("string")
    return F.concat(base, F.lit("/historico/"), month, F.lit("/"), year)


def archive_period(url: Column) -> Column:
    """The period an archive url asks for, when the url is exactly the archive
    address of its own base for that month; else NULL.

    This makes a page url usable as a join-free key: a saved page answers the
    archive request of month ``m`` at base ``b`` exactly when
    ``archive_period(url) = m`` and ``url_base(url) = b``.
    """
    tail = F.regexp_extract(url, "/historico/(.*)\\z", 1)
    parsed = F.regexp_extract(tail, "^([1-9]|1[0-2])/([0-9]{4})\\z", 0)
    month = F.regexp_extract(tail, "^([1-9]|1[0-2])/([0-9]{4})\\z", 1).try_cast("int")
    year = F.regexp_extract(tail, "^([1-9]|1[0-2])/([0-9]{4})\\z", 2)
    period = F.format_string("%s-%02d", year, month)
    exact = F.concat(url_base(url), F.lit("/historico/"), parsed) == url
    return F.when((parsed != "") & exact, period)


def url_archive_period(url: Column) -> Column:
    """``YYYY-MM`` built from an archive url's month and year, whatever its base."""
    month = F.regexp_extract(url, "/historico/([0-9]+)/([0-9]+)", 1).try_cast("int")
    year = F.regexp_extract(url, "/historico/([0-9]+)/([0-9]+)", 2).try_cast("int")
    return F.when(month.isNotNull() & year.isNotNull(),
                  F.format_string("%04d-%02d", year, month))
