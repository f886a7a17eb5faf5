"""File names of the exchange format, parsed and formatted as columns.

Names look like ``ass_hh_E06000001_OA11_2020.csv``: kind, district code,
area resolution, an optional variant, the year and an optional ``_2``
suffix for a second copy. The ``_hh`` kinds are tried first so that
``ass_hh`` never parses as ``ass``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import COUNTRY_BY_LETTER, FILE_NAME_PATTERN


def last_part(path: Column | str) -> Column:
    """The part of a ``/``-separated path after the last ``/``."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def parse_file_name(name: Column | str) -> Column:
    """A struct of kind, district, resolution, variant, year, copy, parsed.

    Every field is null, and ``parsed`` false, when the whole name does not
    match the pattern (case-sensitive).
    """
    name = F.col(name) if isinstance(name, str) else name
    ok = F.coalesce(name.rlike(FILE_NAME_PATTERN), F.lit(False))

    def group(i: int) -> Column:
        return F.regexp_extract(name, FILE_NAME_PATTERN, i)

    def when_ok(value: Column) -> Column:
        return F.when(ok, value)

    variant = group(4)
    return F.struct(
        when_ok(group(1)).alias("kind"),
        when_ok(group(2)).alias("district"),
        when_ok(group(3)).alias("resolution"),
        when_ok(F.when(variant != "", variant)).alias("variant"),
        when_ok(group(5).try_cast("int")).alias("year"),
        when_ok(group(6) != "").alias("copy"),
        ok.alias("parsed"),
    )


def format_file_name(prefix: str, resolution: str, variant: str | None, district: Column, year: Column) -> Column:
    """The exchange-format name of one cell, e.g. ``ssm_E06000001_MSOA11_ppp_2020.csv``."""
    middle = f"_{resolution}" + (f"_{variant}" if variant else "")
    return F.format_string(f"{prefix}_%s{middle}_%04d.csv", district, year.cast("int"))


def country_of(code: Column | str) -> Column:
    """England, Wales or Scotland from the code's first letter; null otherwise."""
    code = F.col(code) if isinstance(code, str) else code
    first = F.substring(code, 1, 1)
    out = F.lit(None).cast("string")
    for letter, country in reversed(COUNTRY_BY_LETTER):
        out = F.when(first == letter, country).otherwise(out)
    return out
