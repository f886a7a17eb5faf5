"""Constants of the population data model and the default storage layout."""

from __future__ import annotations

from dataclasses import dataclass, field

# Years of the projected population tables, inclusive.
PROJECTION_YEARS = tuple(range(2011, 2040))

# Snapshot years for which people are assigned to households.
SNAPSHOT_YEARS = (2012, 2020, 2022, 2032, 2039)

# The value a link column holds when a person has no household or a
# household has no head.
UNASSIGNED = -1

# File-name conventions of the exchange format, one CSV per kind, district and
# year:  ssm_{d}_MSOA11_ppp_{y}.csv, ssm_hh_{d}_OA11_{y}.csv,
#        ass_{d}_MSOA11_{y}.csv,     ass_hh_{d}_OA11_{y}.csv
# plus one base household file per district, hh_{d}_OA11_2011.csv.
FILE_NAME_PATTERN = (
    r"^(ass_hh|ssm_hh|ass|ssm)_([A-Z][0-9]{8})_([A-Z]+[0-9]{2})"
    r"(?:_([a-z]+))?_([0-9]{4})(_2)?\.csv$"
)
BASE_HOUSEHOLD_FILE = "hh_{district}_OA11_2011.csv"

# A district code is one upper-case letter followed by eight digits.
DISTRICT_CODE_PATTERN = r"^[A-Z][0-9]{8}$"

# Countries a district is published under, by the first letter of its code.
COUNTRY_BY_LETTER = (("E", "England"), ("W", "Wales"), ("S", "Scotland"))

# Files one complete district simulation produces: 29 projection years of
# people and households, five snapshot years of assigned people and
# households, and one base household file.
FILES_PER_DISTRICT = 2 * len(PROJECTION_YEARS) + 2 * len(SNAPSHOT_YEARS) + 1


@dataclass(frozen=True)
class Layout:
    """Where the batch run, the simulation and the publishing put their files.

    The audit and publish jobs read a listing of these roots, so the roots are
    names in that listing, not paths this library opens.
    """

    sim_output_root: str = "/srv/popsim/sim_output"
    sim_data_dir: str = "simulation/data"
    published_root: str = "/srv/popsim/collated/main"
    collated_roots: tuple[str, ...] = field(
        default=(
            "/srv/popsim/collated/main",
            "/srv/popsim/collated/extra_west",
            "/srv/popsim/collated/extra_north",
        )
    )
    download_root: str = "/srv/popsim/downloads/batch-2026-05-11-09-30-12"


DEFAULT_LAYOUT = Layout()
