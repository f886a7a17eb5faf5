"""Lookup validation, file-name parsing and district selection."""

import pytest
from pyspark.sql import functions as F

from districtflow.errors import InvalidLookupError, NoDistrictSourceError
from districtflow.functions.filenames import format_file_name, parse_file_name
from districtflow.operators.selection import select_districts
from districtflow.sources import lookups
from districtflow.sources.kinds import KINDS


def test_source_codes_are_trimmed_and_validated(spark):
    ok = spark.createDataFrame([(" E06000001 ",), ("W06000002",)], "code string")
    assert sorted(r.code for r in lookups.scan_source_districts(ok).collect()) == ["E06000001", "W06000002"]
    bad = spark.createDataFrame([("E0600001",), ("W06000002",), ("W06000002",)], "code string")
    with pytest.raises(InvalidLookupError, match="E0600001.*W06000002"):
        lookups.scan_source_districts(bad)


def test_target_names_kept_and_country_checked(spark):
    names = [("E06000001", 'Ashwick "Upper" Vale, Outer ', "England"), ("S12000001", "Kin Ràsaig", "Scotland")]
    ok = spark.createDataFrame(names, "code string, name string, country string")
    assert sorted(r.name for r in lookups.scan_target_districts(ok).collect()) == sorted(n for _, n, _ in names)
    bad = spark.createDataFrame([("E06000001", "x", "Narnia")], "code string, name string, country string")
    with pytest.raises(InvalidLookupError, match="Narnia"):
        lookups.scan_target_districts(bad)


def test_crosswalk_order_is_explicit(spark):
    rows = [(30, "A", "B", "a", "b"), (10, "C", "C", "c", "c"), (20, "D", "E", "d", "e")]
    df = spark.createDataFrame(rows, "map_pos long, old_code string, new_code string, old_name string, new_name string")
    out = lookups.scan_boundary_changes(df).orderBy("map_pos").collect()
    assert [(r.crosswalk_pos, r.map_pos) for r in out] == [(0, 10), (1, 20), (2, 30)]


def test_file_names_parse_back(spark):
    df = spark.createDataFrame([("E06000001", 2012)], "district string, year int")
    for kind in KINDS:
        name = format_file_name(kind.file_prefix, kind.resolution, kind.variant, F.col("district"), F.col("year"))
        parsed = df.select(parse_file_name(name).alias("p")).collect()[0].p
        assert (parsed.kind, parsed.district, parsed.year, parsed.parsed) == (kind.file_prefix, "E06000001", 2012, True)


def test_unparseable_names_give_nulls(spark):
    names = ["ass_E0600001_MSOA11_2012.csv", "ass_hh_E06000001_OA11_2012_2.csv", "notes.csv", "ASS_E06000001_MSOA11_2012.csv"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: r.p for r in df.select("name", parse_file_name("name").alias("p")).collect()}
    assert got["ass_hh_E06000001_OA11_2012_2.csv"].kind == "ass_hh"
    assert got["ass_hh_E06000001_OA11_2012_2.csv"].copy is True
    for n in ("ass_E0600001_MSOA11_2012.csv", "notes.csv", "ASS_E06000001_MSOA11_2012.csv"):
        assert got[n].parsed is False and got[n].kind is None and got[n].year is None


def test_select_districts(spark):
    targets = spark.createDataFrame([("E06000001",), ("E06000002",)], "code string")
    explicit = select_districts(targets, codes=["X", "Y", "X"]).collect()
    assert [(r.code, r.position) for r in explicit] == [("X", 0), ("Y", 1), ("X", 2)]
    assert select_districts(targets).count() == 2
    with pytest.raises(NoDistrictSourceError):
        select_districts(targets, codes=None, use_table=False)
    with pytest.raises(NoDistrictSourceError):
        select_districts(targets.withColumnRenamed("code", "LAD20CD"))


def test_code_chains_long_cycles_and_repeats_match_walk(spark):
    import duckdb

    from districtflow.operators.crosswalk import RESOLVE_CODE_CHAINS_SQL, resolve_code_chains
    from oracle import assert_same

    # Made-up crosswalk: a five-hop chain, a two-code cycle with a code leading
    # into it, a self-mapping, a code remapped twice (the later row wins) and
    # a chain ending outside the target list.
    rows = [
        (1, "A1", "A2"), (2, "A2", "A3"), (3, "A3", "A4"), (4, "A4", "A5"), (5, "A5", "A6"),
        (6, "X1", "X2"), (7, "X2", "X1"), (8, "W1", "X1"),
        (9, "S1", "S1"),
        (10, "R1", "Q1"), (11, "R1", "A6"),
        (12, "U1", "U2"),
    ]
    changes = spark.createDataFrame(
        [(p, o, n, o.lower(), n.lower()) for p, o, n in rows],
        "map_pos long, old_code string, new_code string, old_name string, new_name string",
    )
    target = spark.createDataFrame([("A6", "a6", "England"), ("Q1", "q1", "England")],
                                   "code string, name string, country string")
    con = duckdb.connect()
    con.register("boundary_changes", changes.toPandas())
    con.register("target_districts", target.toPandas())
    got = resolve_code_chains(changes, target)
    assert_same(got, con, RESOLVE_CODE_CHAINS_SQL)
    by_code = {r.code: r for r in got.collect()}
    assert (by_code["A1"].final_code, by_code["A1"].hops, by_code["A1"].in_target) == ("A6", 5, True)
    assert by_code["W1"].final_code is None and by_code["X2"].hops is None
    assert (by_code["R1"].final_code, by_code["R1"].hops) == ("A6", 1)
    assert (by_code["U1"].final_code, by_code["U1"].in_target) == ("U2", False)
    assert "S1" not in by_code


def test_every_bad_code_is_named_and_white_space_goes(spark):
    from districtflow.errors import InvalidLookupError
    from districtflow.sources.lookups import scan_source_districts

    good = spark.createDataFrame([("\tE06000001 \n",)], "code string")
    assert scan_source_districts(good).first().code == "E06000001"
    bad = spark.range(1001).selectExpr("concat('bad', id) code")
    with pytest.raises(InvalidLookupError) as error:
        scan_source_districts(bad)
    assert all(f"'bad{i}'" in str(error.value) for i in range(1001))
