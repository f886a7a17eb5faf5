"""A merge small enough to compute by hand: three predecessors B, A, C of a new
district N, in that crosswalk order, for one year. Ids collide between the
predecessors, household ids have gaps and are out of file order, and A's
assigned rows are reordered and omit one person, so maps built from the wrong
table would give other ids."""

import pytest

from districtflow.operators.merge import assignment_maps, merge_assignment, merge_projection
from districtflow.operators.rekey import CodeMap
from districtflow.sources.kinds import (
    HOUSEHOLD_ASSIGNMENT,
    HOUSEHOLD_PROJECTION,
    PERSON_ASSIGNMENT,
    PERSON_PROJECTION,
)
from districtflow.sources.tables import Population

YEAR = 2012


@pytest.fixture(scope="module")
def golden(spark):
    def rows(spec):
        return [(d, YEAR, pos, i) for d, ids in spec for pos, i in enumerate(ids)]

    pp = spark.createDataFrame(
        rows([("B", [0, 5, 2]), ("A", [4, 0, 1]), ("C", [9, 0])]), "district string, year int, row_pos long, pid long"
    )
    hp = spark.createDataFrame(
        rows([("B", [7, 3]), ("A", [1, 0]), ("C", [0])]), "district string, year int, row_pos long, hid long"
    )
    pa = spark.createDataFrame(
        [("B", YEAR, 0, 0, 7, "b1"), ("B", YEAR, 1, 5, 7, "b1"), ("B", YEAR, 2, 2, -1, "b2"),
         ("A", YEAR, 0, 0, 0, "a1"), ("A", YEAR, 1, 4, 1, "a2"),
         ("C", YEAR, 0, 9, -1, "c1"), ("C", YEAR, 1, 0, 0, "c1")],
        "district string, year int, row_pos long, pid long, hid long, area string",
    )
    ha = spark.createDataFrame(
        [("B", YEAR, 0, 7, 5, "b1"), ("B", YEAR, 1, 3, -1, "b2"),
         ("A", YEAR, 0, 0, 0, "a1"), ("A", YEAR, 1, 1, 4, "a2"),
         ("C", YEAR, 0, 0, 0, "c1")],
        "district string, year int, row_pos long, hid long, hrpid long, area string",
    )
    source = spark.createDataFrame([("A",), ("B",), ("C",)], "code string")
    target = spark.createDataFrame([("N", "New", "England")], "code string, name string, country string")
    changes = spark.createDataFrame(
        [(10, "B", "N", "b", "n"), (20, "A", "N", "a", "n"), (30, "C", "N", "c", "n")],
        "map_pos long, old_code string, new_code string, old_name string, new_name string",
    )
    cmap = CodeMap.build(source, target, changes)
    return Population(pp, hp, pa, ha), cmap


def ordered(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("row_pos").collect()]


def test_projected_ids(golden):
    pop, cmap = golden
    people = merge_projection(pop.person_projection, PERSON_PROJECTION, cmap, [YEAR])
    assert ordered(people, "pid") == [(0,), (5,), (2,), (6,), (7,), (8,), (9,), (10,)]
    assert ordered(people, "source_district") == [("B",)] * 3 + [("A",)] * 3 + [("C",)] * 2
    households = merge_projection(pop.household_projection, HOUSEHOLD_PROJECTION, cmap, [YEAR])
    assert ordered(households, "hid") == [(7,), (3,), (8,), (9,), (10,)]


def test_assigned_ids_and_links(golden):
    pop, cmap = golden
    maps = assignment_maps(pop, cmap, [YEAR])
    people = merge_assignment(pop.person_assignment, PERSON_ASSIGNMENT, cmap, maps, [YEAR])
    assert ordered(people, "pid", "hid") == [(0, 7), (5, 7), (2, -1), (7, 9), (6, 8), (9, -1), (10, 10)]
    households = merge_assignment(pop.household_assignment, HOUSEHOLD_ASSIGNMENT, cmap, maps, [YEAR])
    assert ordered(households, "hid", "hrpid") == [(7, 5), (3, -1), (9, 7), (8, 6), (10, 10)]
    assert [r.row_pos for r in people.orderBy("row_pos").collect()] == list(range(7))


def test_unknown_link_becomes_null_not_sentinel(spark, golden):
    pop, cmap = golden
    extra = spark.createDataFrame(
        [("A", YEAR, 2, 1, 42, "a1")], "district string, year int, row_pos long, pid long, hid long, area string"
    )
    pa = pop.person_assignment.unionByName(extra)
    maps = assignment_maps(pop, cmap, [YEAR])
    people = merge_assignment(pa, PERSON_ASSIGNMENT, cmap, maps, [YEAR])
    row = people.filter("source_district = 'A' AND source_row_pos = 2").collect()[0]
    assert row.pid == 8 and row.hid is None
