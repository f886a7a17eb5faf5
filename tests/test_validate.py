"""The merge gate against a brute-force recount in pandas.

The odd tables carry repeated rows, repeated ids, nulls and dangling links in
the districts that are merged, so every rule has something to find there. The
recount walks each merged cell directly: rows against the constituents' rows,
repeated ids and heads, ids out of range, missing values, households or heads
in several areas, and constituent rows whose id or link is not in their own
projected cell.
"""

from __future__ import annotations

import pandas as pd
import pytest

from districtflow import jobs
from districtflow.operators import validate
from districtflow.sources.kinds import HOUSEHOLD_ASSIGNMENT, KINDS, PERSON_ASSIGNMENT

# (column, projected table holding the ids, -1 and null allowed)
REFERENCES = {
    "person_assignment": [("pid", "person_projection", "pid", False), ("hid", "household_projection", "hid", True)],
    "household_assignment": [("hid", "household_projection", "hid", False), ("hrpid", "person_projection", "pid", True)],
}


def _local(df, codes):
    return df.filter(df.district.isin(codes)).toPandas()


def _repeats(values: pd.Series) -> int:
    values = values.dropna()
    return int(len(values) - values.nunique())


def brute_force(pop, cmap, merged) -> dict:
    code_rows = cmap.rows.toPandas()
    new_codes = sorted(set(code_rows.new_code))
    old_codes = sorted(set(code_rows.old_code))
    source = {k.name: _local(pop.table(k.name), old_codes) for k in KINDS}
    expected = {}
    for kind in KINDS:
        cols = pop.table(kind.name).columns
        out = _local(merged[kind.name], new_codes)
        for new_code in new_codes:
            consts = code_rows[code_rows.new_code == new_code].sort_values("ord").old_code.tolist()
            for year in kind.years:
                src = source[kind.name]
                n_in = sum(int(((src.district == c) & (src.year == year)).sum()) for c in consts)
                cell = out[(out.district == new_code) & (out.year == year)][cols]
                ids = cell[kind.id_col]
                below = ids < 0
                if kind.link_col:
                    below = below | (cell[kind.link_col] < -1)
                found = {
                    "rows": abs(len(cell) - n_in),
                    "unique_id": _repeats(ids),
                    "id_bounds": int(below.sum()),
                    "nulls": int(cell.isna().sum().sum()),
                }
                if kind is HOUSEHOLD_ASSIGNMENT:
                    found["unique_head"] = _repeats(cell.hrpid[cell.hrpid != -1])
                if kind.assigned:
                    key = "hid" if kind is PERSON_ASSIGNMENT else "hrpid"
                    keyed = cell[cell[key].notna() & (cell[key] != -1)]
                    found["single_area"] = int((keyed.groupby(key)["area"].nunique() > 1).sum())
                    bad = set()
                    for c in consts:
                        rows = src[(src.district == c) & (src.year == year)]
                        for col, ref_kind, ref_col, sentinel in REFERENCES[kind.name]:
                            ref = source[ref_kind]
                            known = set(ref[(ref.district == c) & (ref.year == year)][ref_col].dropna())
                            checked = rows[rows[col].notna() & (rows[col] != -1)] if sentinel else rows
                            missing = checked[~checked[col].isin(known)]
                            bad |= {(c, int(p)) for p in missing.row_pos}
                    found["references"] = len(bad)
                for rule in validate.RULES[kind.name]:
                    expected[(kind.name, new_code, int(year), rule)] = found[rule]
    return expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_gate_matches_brute_force(spark, data_root, folder):
    pop, cmap, merged = jobs._merged_for_checks(spark, f"{data_root}/{folder}")
    report = validate.validate_tables(pop, merged, cmap).toPandas()
    got = {
        (r.kind, r.district, int(r.year), r.rule): int(r.violations) for r in report.itertuples(index=False)
    }
    assert len(got) == len(report), "one line per cell and rule"
    assert got == brute_force(pop, cmap, merged)


def test_odd_tables_break_rules_in_merged_cells(spark, data_root):
    pop, cmap, merged = jobs._merged_for_checks(spark, f"{data_root}/odd")
    report = validate.validate_tables(pop, merged, cmap)
    assert report.filter("violations > 0").count() > 0
