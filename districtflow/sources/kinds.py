"""The four population kinds and the roles of their columns.

Each kind is one table covering every district and year. A kind has its own
id column, optionally a link column pointing at another kind's ids, and the
years it covers. Everything else is payload and passes through untouched.
"""

from __future__ import annotations

from dataclasses import dataclass

from ..config import PROJECTION_YEARS, SNAPSHOT_YEARS


@dataclass(frozen=True)
class Kind:
    name: str
    id_col: str
    id_kind: str
    link_col: str | None
    link_kind: str | None
    years: tuple[int, ...]
    file_prefix: str
    resolution: str
    variant: str | None

    @property
    def assigned(self) -> bool:
        return self.link_col is not None


PERSON_PROJECTION = Kind(
    "person_projection", "pid", "person", None, None, PROJECTION_YEARS, "ssm", "MSOA11", "ppp"
)
HOUSEHOLD_PROJECTION = Kind(
    "household_projection", "hid", "household", None, None, PROJECTION_YEARS, "ssm_hh", "OA11", None
)
PERSON_ASSIGNMENT = Kind(
    "person_assignment", "pid", "person", "hid", "household", SNAPSHOT_YEARS, "ass", "MSOA11", None
)
HOUSEHOLD_ASSIGNMENT = Kind(
    "household_assignment", "hid", "household", "hrpid", "person", SNAPSHOT_YEARS, "ass_hh", "OA11", None
)

KINDS = (PERSON_PROJECTION, HOUSEHOLD_PROJECTION, PERSON_ASSIGNMENT, HOUSEHOLD_ASSIGNMENT)
PROJECTED = (PERSON_PROJECTION, HOUSEHOLD_PROJECTION)
ASSIGNED = (PERSON_ASSIGNMENT, HOUSEHOLD_ASSIGNMENT)

CELL = ("district", "year")

# Columns of the files, besides which district and year come from the file's name.
_PERSON = "pid long, area string, sex int, age int, ethnicity int"
_HOUSEHOLD = (
    "hid long, area string, dwelling_type int, tenure int, rooms int, bedrooms int, occupants int, "
    "central_heating boolean, composition int, hrp_nssec int, hrp_ethnicity int, communal_size int"
)
FILE_COLUMNS = {
    "person_projection": _PERSON,
    "household_projection": _HOUSEHOLD,
    "person_assignment": _PERSON.replace("pid long", "pid long, hid long"),
    "household_assignment": _HOUSEHOLD.replace("hid long", "hid long, hrpid long"),
}


def file_columns(kind: str) -> dict[str, str]:
    """Name and type of each column that a kind's files have."""
    return dict(column.split(" ") for column in FILE_COLUMNS[kind].split(", "))
