"""Files written by hand, and files of the exchange format read back."""

import pytest
from districtflow.operators.rekey import CodeMap
from districtflow.operators.validate import column_sets
from districtflow.sources.manifest import list_tree

PEOPLE = "ssm_E06000001_MSOA11_ppp_2012"


@pytest.fixture
def folder(tmp_path):
    """Two districts' people with their columns in another order, and files that aren't loaded."""
    (tmp_path / "in/deep/er").mkdir(parents=True)
    (tmp_path / f"in/{PEOPLE}.csv").write_text('Age,PID,area,Sex,note,ethnicity\n,7,"E1 ""x""\nsecond, line ",1,n,2\n5,3, E2,2,,1\n')
    (tmp_path / f"in/{PEOPLE}_2.csv").write_text("PID,age,area,sex,ethnicity\n1,1,E,1,1\n")
    (tmp_path / "in/deep/er/ssm_E06000002_MSOA11_ppp_2012.csv").write_text("pid,area,sex,age\n" + "".join(f"{9 - i},A,1,{i}\n" for i in range(5)))
    (tmp_path / "in/notes.csv").write_text("free text\n")
    (tmp_path / "in/ass_E06000001_MSOA11_2012.csv").write_text("")
    return tmp_path


def test_files_of_a_merger_must_have_the_same_columns(spark):
    headers = spark.createDataFrame(
        [("person_assignment", d, 2012, False, h) for d, h in (("A", ["pid", "area"]), ("B", ["pid"]), ("C", ["x"]))],
        "kind string, district string, year int, copy boolean, header array<string>",
    )
    cmap = CodeMap.of(spark.createDataFrame([("N", 0, "A"), ("N", 1, "B")], "new_code string, ord int, old_code string"))
    got = {(r.source_district, tuple(r.missing_columns), r.ok) for r in column_sets(headers, cmap).collect()}
    assert got == {("A", (), True), ("B", ("area",), False)}


def test_listing_goes_down_every_level(spark, folder):
    got = {(r.rel_path, r.entry_type, r.size_bytes) for r in list_tree(spark, [str(folder / "in"), str(folder / "none")]).collect()}
    assert ("deep/er", "dir", None) in got and ("ass_E06000001_MSOA11_2012.csv", "file", 0) in got and len(got) == 7
