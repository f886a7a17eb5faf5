"""Jobs that deal with single districts and years, on one merged district and two unchanged ones."""

import os

import pytest
from pyspark.sql import functions as F

from districtflow.operators.crosswalk import constituents
from districtflow.operators.rekey import CodeMap, id_map, id_ranges, traced
from districtflow.operators.tasks import latest_by
from districtflow.plans.release import release_population
from districtflow.sources.kinds import HOUSEHOLD_PROJECTION, KINDS, PERSON_PROJECTION
from districtflow.sources.tables import Lookups, Population, read_lookups, read_population, read_table
from districtflow.streaming import monitor


@pytest.fixture(scope="module")
def few(spark, data_root):
    """The tables cut to the smallest merger and two small unchanged districts."""
    folder = f"{data_root}/sf0.001"
    lk, pop = read_lookups(spark, folder), read_population(spark, folder)
    members = constituents(lk.source_districts, lk.target_districts, lk.boundary_changes).collect()
    mergers = {}
    for m in members:
        if m.target != m.source:
            mergers.setdefault(m.target, []).append(m.source)
    merged = min((t for t, s in mergers.items() if len(s) > 1), key=lambda t: (len(mergers[t]), t))
    kept = sorted(m.source for m in members if m.target == m.source)[:2]
    sources = [*mergers[merged], *kept]
    lookups = Lookups(
        lk.source_districts.filter(F.col("code").isin(sources)), lk.target_districts.filter(F.col("code").isin([merged, *kept])),
        lk.boundary_changes.filter(F.col("new_code") == merged),
    )
    tables = {
        k.name: spark.createDataFrame(pop.table(k.name).filter(F.col("district").isin(sources)).collect(), pop.table(k.name).schema)
        for k in KINDS
    }
    return Population(**tables), lookups, merged, mergers[merged], kept


def test_a_fault_holds_back_its_district_and_year_alone(spark, few, tmp_path):
    pop, lookups, merged, sources, kept = few
    at = (F.col("district") == kept[0]) & (F.col("year") == 2020)
    people = pop.person_assignment.withColumn("age", F.when(~at, F.col("age")))
    faulty = Population(pop.person_projection, pop.household_projection, people, pop.household_assignment)
    log = spark.createDataFrame(
        [("j", d, d, "completed", int(d == kept[1]), i) for i, d in enumerate([*sources, *kept])],
        "job_id string, task_id string, district string, state string, exit_code int, reported_at int",
    )
    done = release_population(spark, faulty, lookups, log, str(tmp_path / "out"))
    rows = {(r.district, r.year): r for r in done.report.collect()}
    assert len(rows) == 15
    assert not any(r.released for (d, _), r in rows.items() if d == kept[1])
    broken = {(r.district, r.year): r.rule for r in done.held_back.collect() if r.district != kept[1]}
    assert {k for k, r in rows.items() if not r.released and r.district != kept[1]} == set(broken)
    assert broken[kept[0], 2020] == "nulls" and rows[kept[0], 2012].released and rows[merged, 2020].released
    for kind in KINDS:
        written = spark.read.parquet(str(tmp_path / "out" / kind.name)).select("district", "year").distinct()
        assert {tuple(r) for r in written.collect()} == {k for k, r in rows.items() if r.released}
    assert all((r.rows > 0) == r.released for r in rows.values())


def test_ids_are_traced_back_through_their_ranges(spark, few):
    pop, lookups, *_ = few
    cmap = CodeMap.build(lookups.source_districts, lookups.target_districts, lookups.boundary_changes)
    for kind in (PERSON_PROJECTION, HOUSEHOLD_PROJECTION):
        table, years = pop.table(kind.name), (2011, 2020)
        ids = id_map(table, kind, cmap, years).withColumn("id_kind", F.lit(kind.id_kind))
        found = traced(ids.select("id_kind", "district", "year", F.col("new_id").alias("id")), id_ranges(table, kind, cmap, years))
        want = {(r.year, r.new_id): (r.source_district, r.old_id if r.ord == 0 else None) for r in ids.collect()}
        assert {(r.year, r.id): (r.source_district, r.old_id) for r in found.collect()} == want
        rows = {}
        for r in table.filter(F.col("year").isin(list(years))).orderBy("row_pos").collect():
            rows.setdefault((r.district, r.year), []).append(r[kind.id_col])
        later = {(r.year, r.new_id): r.old_id for r in ids.collect() if r.ord > 0}
        assert {(r.year, r.id): rows[r.source_district, r.year][r.position] for r in found.collect() if r.old_id is None} == later


def test_readiness_follows_the_log_in_any_order_and_after_a_restart(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    log, lk = read_table(spark, folder, "task_states"), read_lookups(spark, folder)
    members = constituents(lk.source_districts, lk.target_districts, lk.boundary_changes)
    table, out = tmp_path / "task_states.parquet", str(tmp_path / "out")  # a table stored as a folder

    def watch():
        args = (str(tmp_path), "task_states*.parquet", members, lk.target_districts, f"{out}/checkpoint", f"{out}/result")
        monitor.stream_ready_districts(spark, *args, files_per_trigger=2).awaitTermination()
        return {tuple(r) for r in monitor.read_result(spark, f"{out}/result").collect()}

    late = F.pmod(F.hash("task_id", "state"), F.lit(3))
    log.where(late == 2).unionByName(log.limit(9)).repartition(3).write.parquet(str(table))
    early = watch()
    log.where(late < 2).repartition(2).write.mode("append").parquet(str(table))
    want = {tuple(r) for r in monitor.ready_districts(latest_by(log, ["district"]), members, lk.target_districts).collect()}
    assert watch() == want != early
