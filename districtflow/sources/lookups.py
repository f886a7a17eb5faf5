"""Validated readers for the three lookup tables.

The lookups are small (hundreds of rows) but drive every merge: a bad code
or a repeated one would silently merge the wrong districts, so the readers
fail loudly and name what is wrong.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import COUNTRY_BY_LETTER, DISTRICT_CODE_PATTERN
from ..errors import InvalidLookupError

_SPACE_AROUND = r"^\s+|\s+$"


def _trimmed(column: str) -> Column:
    """``column`` without white space of any kind around it."""
    return F.regexp_replace(column, _SPACE_AROUND, "")


def _offending(df: DataFrame, column: str) -> list[str]:
    return [str(r[0]) for r in df.select(column).distinct().collect()]


def _validated_codes(df: DataFrame, what: str) -> None:
    invalid = df.filter(~F.coalesce(F.col("code").rlike(DISTRICT_CODE_PATTERN), F.lit(False)))
    repeated = df.groupBy("code").count().filter("count > 1")
    bad = _offending(invalid, "code")
    twice = _offending(repeated, "code")
    if bad or twice:
        raise InvalidLookupError(f"{what}: invalid codes {sorted(map(str, bad))}, repeated codes {sorted(twice)}")


def scan_source_districts(source_districts: DataFrame) -> DataFrame:
    """Codes of the districts the simulation ran, trimmed and validated."""
    out = source_districts.select(_trimmed("code").alias("code"))
    _validated_codes(out, "source districts")
    return out


def scan_target_districts(target_districts: DataFrame) -> DataFrame:
    """Current districts of all countries; names are kept exactly as stored."""
    out = target_districts.select(
        _trimmed("code").alias("code"), F.col("name"), F.col("country")
    )
    _validated_codes(out, "target districts")
    countries = [name for _, name in COUNTRY_BY_LETTER]
    unknown = _offending(out.filter(~F.coalesce(F.col("country").isin(countries), F.lit(False))), "country")
    if unknown:
        raise InvalidLookupError(f"target districts: unknown countries {unknown}")
    return out


def scan_boundary_changes(boundary_changes: DataFrame) -> DataFrame:
    """The crosswalk in its own order; nothing is dropped or deduplicated.

    ``crosswalk_pos`` numbers the rows by ``map_pos``. The order decides
    which predecessor of a merged district keeps its ids.
    """
    order = Window.orderBy("map_pos")
    return boundary_changes.select(
        (F.rank().over(order) - 1).cast("long").alias("crosswalk_pos"),
        F.col("map_pos"),
        _trimmed("old_code").alias("old_code"),
        _trimmed("new_code").alias("new_code"),
        F.col("old_name"),
        F.col("new_name"),
    )


# Reference SQL (DuckDB) stating what the scans return on valid lookups; the
# test suite compares the scans with it.

SCAN_SOURCE_DISTRICTS_SQL = "SELECT trim(code) AS code FROM source_districts"

SCAN_TARGET_DISTRICTS_SQL = "SELECT trim(code) AS code, name, country FROM target_districts"

SCAN_BOUNDARY_CHANGES_SQL = """
SELECT CAST(rank() OVER (ORDER BY map_pos) - 1 AS BIGINT) AS crosswalk_pos, map_pos,
       trim(old_code) AS old_code, trim(new_code) AS new_code, old_name, new_name
FROM boundary_changes"""

SELECT_DISTRICTS_SQL = "SELECT code, CAST(NULL AS INTEGER) AS position FROM target_districts"
