"""Links between people and households."""

from districtflow.operators.linked import people_without_household


def test_people_without_household_are_found_without_moving_people(spark):
    people = spark.createDataFrame(
        [("A", 2020, 1, 7), ("A", 2020, 2, -1), ("A", 2020, 3, None), ("A", 2020, 4, 8), ("A", 2012, 5, 7), (None, 2020, 6, 7),
         ("A", 2020, 4, 8)],
        "district string, year int, pid long, hid long",
    )
    households = spark.createDataFrame(
        [("A", 2020, 7), ("A", 2020, -1), ("A", 2020, None), (None, 2020, 7)], "district string, year int, hid long"
    )
    found = people_without_household(people, households)
    assert sorted(r.pid for r in found.collect()) == [2, 3, 4, 4, 5, 6]
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
