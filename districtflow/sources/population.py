"""One typed view over the four population kinds for chosen districts and years."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import SNAPSHOT_YEARS
from ..errors import MissingCellError
from ..functions.position import with_position
from .kinds import KINDS
from .tables import Population


def selected_cells(districts: Sequence[str], years: Sequence[int]) -> list[tuple[str, str, int]]:
    """(kind, district, year) cells a scan of ``districts`` and ``years`` must find."""
    cells = []
    for kind in KINDS:
        kind_years = [y for y in years if y in kind.years] if kind.assigned else list(years)
        if kind.assigned:
            kind_years = [y for y in kind_years if y in SNAPSHOT_YEARS]
        cells += [(kind.name, d, int(y)) for d in districts for y in kind_years]
    return cells


def scan_population(pop: Population, districts: Sequence[str], years: Sequence[int]) -> DataFrame:
    """Rows of the selected cells with their file position; a missing cell fails.

    The expected cells are a lookup-sized grid (districts x years x kinds);
    the present cells are found with one distinct aggregation per kind, and
    the job fails naming every expected cell without rows.
    """
    spark = pop.person_projection.sparkSession
    expected = spark.createDataFrame(selected_cells(districts, years), "kind string, district string, year int")
    parts = []
    for kind in KINDS:
        t = pop.table(kind.name).filter(F.col("district").isin(list(districts)) & F.col("year").isin(list(years)))
        if kind.assigned:
            t = t.filter(F.col("year").isin(list(SNAPSHOT_YEARS)))
        link = F.col(kind.link_col) if kind.link_col else F.lit(None)
        parts.append(
            t.select(
                F.lit(kind.name).alias("kind"), "district", F.col("year").cast("int").alias("year"), "row_pos",
                F.col(kind.id_col).cast("long").alias("id"), link.cast("long").alias("link"), "area",
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    present = rows.select("kind", "district", "year").distinct()
    missing = expected.join(present, ["kind", "district", "year"], "left_anti").orderBy("kind", "district", "year")
    lost = missing.collect()
    if lost:
        names = ", ".join(f"{r.kind}/{r.district}/{r.year}" for r in lost)
        raise MissingCellError(f"{len(lost)} selected cells have no rows: {names}")
    positioned = with_position(rows, cell=("kind", "district", "year"))
    return positioned.select("kind", "district", "year", "position", "id", "link", "area")
