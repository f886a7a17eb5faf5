"""Ready-to-run jobs over a data set folder.

Each job takes a Spark session and the folder holding the tables
(``{folder}/{table}.parquet``) and returns a DataFrame. Jobs that write
output put it in a fresh folder below the session's shared checkpoint
folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .config import DEFAULT_LAYOUT, FILES_PER_DISTRICT, PROJECTION_YEARS, SNAPSHOT_YEARS
from .functions.filenames import country_of, format_file_name
from .functions.joins import small_table
from .functions.position import with_position
from .operators import audit, checks, crosswalk, summaries, tasks, validate
from .operators.merge import assignment_maps, contract_view, merge_assignment
from .operators.rekey import CodeMap, id_map as build_id_map, id_offsets as build_id_offsets, id_ranges, recoded, remap
from .plans import harmonise as harmonise_plan
from .sources import lookups as lookup_scans
from .sources import manifest as manifests
from .sources.kinds import ASSIGNED, KINDS, PERSON_ASSIGNMENT, PROJECTED
from .sources.tables import read_lookups, read_population, read_table
from .session import new_output_dir, stored


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _code_map(spark: SparkSession, folder: str, strict: bool = False) -> CodeMap:
    lk = read_lookups(spark, folder)
    return CodeMap.build(lk.source_districts, lk.target_districts, lk.boundary_changes, strict=strict)


def _members(spark: SparkSession, folder: str) -> DataFrame:
    lk = read_lookups(spark, folder)
    return crosswalk.constituents(lk.source_districts, lk.target_districts, lk.boundary_changes)


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "file_listing")


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    return manifests.scan_manifest(_listing(spark, folder), DEFAULT_LAYOUT.collated_roots)


# Crosswalk and district lists ------------------------------------------------


def scan_source_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Validated list of the districts the simulation ran."""
    return lookup_scans.scan_source_districts(read_table(spark, folder, "source_districts"))


def scan_target_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Validated current district list of all three countries."""
    return lookup_scans.scan_target_districts(read_table(spark, folder, "target_districts"))


def scan_boundary_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The boundary crosswalk with its row order made explicit."""
    return lookup_scans.scan_boundary_changes(read_table(spark, folder, "boundary_changes"))


def changed_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Target districts that must be built from predecessors."""
    lk = read_lookups(spark, folder)
    return crosswalk.changed_districts(lk.target_districts, lk.source_districts)


def code_map(spark: SparkSession, folder: str) -> DataFrame:
    """Predecessors of every changed district in crosswalk order."""
    lk = read_lookups(spark, folder)
    return crosswalk.code_map(lk.source_districts, lk.target_districts, lk.boundary_changes)


def district_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Where each simulated district's people end up, and how."""
    lk = read_lookups(spark, folder)
    return crosswalk.district_lineage(lk.source_districts, lk.target_districts, lk.boundary_changes)


def crosswalk_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Chains, self-mappings, unused rows and unlisted targets of the crosswalk."""
    lk = read_lookups(spark, folder)
    return crosswalk.crosswalk_anomalies(lk.source_districts, lk.target_districts, lk.boundary_changes)


def resolve_code_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Final successor of every old code through all hops."""
    lk = read_lookups(spark, folder)
    return crosswalk.resolve_code_chains(lk.boundary_changes, lk.target_districts)


def derive_country(spark: SparkSession, folder: str) -> DataFrame:
    """Country each district code is published under."""
    pop = read_population(spark, folder)
    targets = read_table(spark, folder, "target_districts")
    codes = _union(
        [pop.table(k.name).select(F.col("district").alias("code")).distinct() for k in KINDS]
        + [targets.select("code")]
    ).distinct()
    listed = targets.select("code", F.col("country").alias("listed_country"))
    return codes.join(listed, "code", "left").select(
        "code", country_of("code").alias("country"), "listed_country"
    )


def select_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Districts of a batch run taken from the target district list."""
    from .operators.selection import select_districts as pick

    return pick(read_table(spark, folder, "target_districts"), codes=None, use_table=True)


# Population scans --------------------------------------------------------------


def scan_population(spark: SparkSession, folder: str) -> DataFrame:
    """All four kinds for every source district and year, with positions."""
    from .sources.population import scan_population as scan

    pop = read_population(spark, folder)
    codes = [r.code for r in read_table(spark, folder, "source_districts").select("code").collect()]
    return scan(pop, codes, PROJECTION_YEARS)


def row_position(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-based position of every population row within its cell."""
    pop = read_population(spark, folder)
    parts = []
    for k in KINDS:
        rows = with_position(pop.table(k.name).select("district", "year", "row_pos"))
        parts.append(rows.select(F.lit(k.name).alias("kind"), "district", F.col("year").cast("int"),
                                 F.col("row_pos").cast("long"), "position"))
    return _union(parts)


def filter_assigned(spark: SparkSession, folder: str) -> DataFrame:
    """Assigned rows whose link is not the unassigned sentinel."""
    pop = read_population(spark, folder)
    parts = []
    for k in ASSIGNED:
        t = pop.table(k.name)
        link = F.col(k.link_col)
        parts.append(
            t.filter(link.isNull() | (link != -1)).select(
                F.lit(k.name).alias("kind"), "district", F.col("year").cast("int"), F.col("row_pos").cast("long"),
                F.col(k.id_col).cast("long").alias("id"), link.cast("long").alias("link"),
            )
        )
    return _union(parts)


def format_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Export file name of every populated cell."""
    pop = read_population(spark, folder)
    parts = []
    for k in KINDS:
        cells = pop.table(k.name).select("district", "year").distinct()
        parts.append(cells.select(
            F.lit(k.name).alias("kind"), "district", F.col("year").cast("int"),
            format_file_name(k.file_prefix, k.resolution, k.variant, F.col("district"), F.col("year")).alias("file_name"),
        ))
    return _union(parts)


# Re-keying ---------------------------------------------------------------------------


def id_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """First new id of every merge constituent, people and households."""
    pop = read_population(spark, folder)
    cmap = _code_map(spark, folder)
    return _union([build_id_offsets(pop.table(k.name), k, cmap, PROJECTION_YEARS) for k in PROJECTED])


def id_map(spark: SparkSession, folder: str) -> DataFrame:
    """Old-to-new id map of people and households of every merged cell."""
    pop = read_population(spark, folder)
    cmap = _code_map(spark, folder)
    parts = []
    for k in PROJECTED:
        m = build_id_map(pop.table(k.name), k, cmap, PROJECTION_YEARS)
        parts.append(m.select(F.lit(k.id_kind).alias("id_kind"), "district", "year", "source_district", "old_id", "new_id"))
    return _union(parts)


def district_id_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The id range each predecessor occupies in every harmonised cell."""
    pop = read_population(spark, folder)
    cmap = CodeMap.of(
        _members(spark, folder).select(F.col("target").alias("new_code"), "ord", F.col("source").alias("old_code"))
    )
    return _union([id_ranges(pop.table(k.name), k, cmap, PROJECTION_YEARS) for k in PROJECTED])


def recode_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Predecessor rows gathered under their new code."""
    pop = read_population(spark, folder)
    cmap = _code_map(spark, folder)
    parts = []
    for k in KINDS:
        t = pop.table(k.name)
        rows = t.filter(F.col("district").isin(list(cmap.old_codes))).join(
            cmap.rows, F.col("district") == F.col("old_code")
        )
        parts.append(rows.select(
            F.lit(k.name).alias("kind"), F.col("new_code").alias("district"), F.col("year").cast("int"), "ord",
            F.col("district").alias("source_district"), F.col("row_pos").cast("long").alias("source_row_pos"),
            F.col(k.id_col).cast("long").alias("id"),
        ))
    return _union(parts)


def _remapped(spark: SparkSession, folder: str, foreign: bool) -> DataFrame:
    pop = read_population(spark, folder)
    cmap = _code_map(spark, folder)
    maps = assignment_maps(pop, cmap, SNAPSHOT_YEARS)
    parts = []
    for k in ASSIGNED:
        rows = recoded(pop.table(k.name), cmap, k.years)
        col, kind_of = (k.link_col, k.link_kind) if foreign else (k.id_col, k.id_kind)
        out = remap(rows, [(col, maps[kind_of], "_new")], keep_sentinel=foreign)
        old, new = ("old_link", "new_link") if foreign else ("old_id", "new_id")
        parts.append(out.select(
            F.lit(k.name).alias("kind"), F.col("new_code").alias("district"), F.col("year").cast("int"),
            F.col("district").alias("source_district"), F.col("row_pos").cast("long").alias("source_row_pos"),
            F.col(col).cast("long").alias(old), F.col("_new").cast("long").alias(new),
        ))
    return _union(parts)


def remap_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Assigned tables' own ids replaced through the projected id maps."""
    return _remapped(spark, folder, foreign=False)


def remap_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Assigned tables' links rewritten, keeping the unassigned sentinel."""
    return _remapped(spark, folder, foreign=True)


def merge_projections(spark: SparkSession, folder: str) -> DataFrame:
    """Merged, re-keyed projected people and households of changed districts, checked and written."""
    merged = harmonise_plan.merge_districts(
        spark, read_population(spark, folder), read_lookups(spark, folder), new_output_dir(spark, "merged"), PROJECTED
    )
    return _union([contract_view(merged[k.name], k, with_link=False) for k in PROJECTED])


def merge_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Merged, re-keyed assigned people and households of changed districts, checked and written."""
    merged = harmonise_plan.merge_districts(
        spark, read_population(spark, folder), read_lookups(spark, folder), new_output_dir(spark, "merged"), ASSIGNED
    )
    return _union([contract_view(merged[k.name], k) for k in ASSIGNED])


def merged_district_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headcounts and person-id range of every merged district and snapshot year."""
    pop = read_population(spark, folder)
    cmap = _code_map(spark, folder, strict=True)
    maps = assignment_maps(pop, cmap, SNAPSHOT_YEARS)
    people = merge_assignment(pop.person_assignment, PERSON_ASSIGNMENT, cmap, maps)
    return summaries.merged_district_summary(people)


# Checks ----------------------------------------------------------------------------------


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Cells with repeated ids."""
    return checks.check_unique(read_population(spark, folder))


def check_id_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Cells with ids below their allowed range."""
    return checks.check_id_bounds(read_population(spark, folder))


def check_no_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Cells and columns with missing values."""
    return checks.check_no_nulls(read_population(spark, folder))


def check_single_area(spark: SparkSession, folder: str) -> DataFrame:
    """Households and heads spread over several areas."""
    return checks.check_single_area(read_population(spark, folder))


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Assigned rows pointing at people or households the projection lacks."""
    return checks.check_references(read_population(spark, folder))


def check_head_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Households whose head is not one of their members."""
    pop = read_population(spark, folder)
    return checks.check_head_membership(pop.person_assignment, pop.household_assignment)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and every rule's violation count for each population cell."""
    return checks.quality_report(read_population(spark, folder))


def projection_assignment_gap(spark: SparkSession, folder: str) -> DataFrame:
    """People and households the assignment dropped or invented."""
    return checks.projection_assignment_gap(read_population(spark, folder), SNAPSHOT_YEARS)


def _merged_for_checks(spark: SparkSession, folder: str):
    pop = read_population(spark, folder)
    cmap = _code_map(spark, folder, strict=True)
    return pop, cmap, harmonise_plan.merged_tables(pop, cmap)


def check_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Merged rows against the constituents' rows, per merged cell."""
    pop, cmap, merged = _merged_for_checks(spark, folder)
    return validate.row_counts(pop, merged, cmap)


def validate_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per merged cell and rule: the gate before writing."""
    pop, cmap, merged = _merged_for_checks(spark, folder)
    return validate.validate_tables(pop, merged, cmap)


# Summaries on current boundaries ----------------------------------------------------


def population_by_district_year(spark: SparkSession, folder: str) -> DataFrame:
    """Projected people and households per current district and year."""
    pop = read_population(spark, folder)
    targets = read_table(spark, folder, "target_districts")
    return summaries.population_by_district_year(
        pop.person_projection, pop.household_projection, _members(spark, folder), targets
    )


def population_change(spark: SparkSession, folder: str) -> DataFrame:
    """Year-on-year change of projected people per current district."""
    pop = read_population(spark, folder)
    targets = read_table(spark, folder, "target_districts")
    return summaries.population_change(pop.person_projection, _members(spark, folder), targets)


def population_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Assigned people and occupied households per area."""
    pop = read_population(spark, folder)
    return summaries.population_by_area(pop.person_assignment, _members(spark, folder))


def household_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Households by number of assigned members, empty ones included."""
    pop = read_population(spark, folder)
    return summaries.household_size_distribution(pop.person_assignment, pop.household_assignment, _members(spark, folder))


def assignment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How completely people were placed and households given a head."""
    pop = read_population(spark, folder)
    targets = read_table(spark, folder, "target_districts")
    return summaries.assignment_coverage(
        pop.person_assignment, pop.household_assignment, _members(spark, folder), targets
    )


def age_sex_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Projected people by sex and five-year age band."""
    pop = read_population(spark, folder)
    return summaries.age_sex_profile(pop.person_projection, _members(spark, folder))


def tenure_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Households and residents by tenure."""
    pop = read_population(spark, folder)
    return summaries.tenure_by_district(pop.person_assignment, pop.household_assignment, _members(spark, folder))


def communal_establishments(spark: SparkSession, folder: str) -> DataFrame:
    """Communal establishments and their places."""
    pop = read_population(spark, folder)
    return summaries.communal_establishments(pop.household_projection, _members(spark, folder))


# Audits of published files ----------------------------------------------------------


def scan_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """CSV files three levels below the collated roots, with parsed names."""
    return _manifest(spark, folder)


def parse_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Fields parsed from every listed CSV file name."""
    return manifests.parse_file_names(_listing(spark, folder))


def select_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Assigned manifest files of the snapshot years."""
    return audit.select_snapshots(_manifest(spark, folder))


def audit_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Assigned files per current district."""
    return audit.audit_coverage(_manifest(spark, folder), read_table(spark, folder, "target_districts"))


def audit_expected_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Assigned files against the expected grid, cell by cell."""
    return audit.audit_expected_grid(_manifest(spark, folder), read_table(spark, folder, "target_districts"))


def audit_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Assigned files of zero bytes."""
    return audit.audit_empty_files(_manifest(spark, folder))


def audit_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Download folders whose file count differs from a full district run."""
    return audit.audit_file_counts(_listing(spark, folder), DEFAULT_LAYOUT.download_root, FILES_PER_DISTRICT)


def root_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Districts published by more than one submission."""
    return audit.root_overlap(_manifest(spark, folder), DEFAULT_LAYOUT.collated_roots)


def missing_sim_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Expected simulation outputs absent from the flat output folder."""
    return audit.missing_sim_outputs(
        _listing(spark, folder), read_table(spark, folder, "source_districts"),
        DEFAULT_LAYOUT.sim_output_root, DEFAULT_LAYOUT.sim_data_dir,
    )


def audit_published(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Final completeness audit of the collated roots; if ``strict``, print the coverage and fail unless all is well."""
    manifest, targets = _manifest(spark, folder), read_table(spark, folder, "target_districts")
    report = audit.audit_published(manifest, targets, DEFAULT_LAYOUT.collated_roots)
    if strict:
        audit.require_published(report, audit.audit_coverage(manifest, targets))
    return report


# Task log -------------------------------------------------------------------------------


def latest_task_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every simulation task."""
    return tasks.latest_task_state(read_table(spark, folder, "task_states"))


def district_run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of each district's most recent task."""
    return tasks.district_run_status(
        read_table(spark, folder, "task_states"), read_table(spark, folder, "source_districts")
    )


def task_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Failed task attempts with the last line of their error text."""
    return tasks.task_failures(read_table(spark, folder, "task_states"))


def task_runtimes(spark: SparkSession, folder: str) -> DataFrame:
    """Run time of every finished task attempt."""
    return tasks.task_runtimes(read_table(spark, folder, "task_states"))


def districts_to_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Source districts to resubmit after a partly failed batch run."""
    sources = read_table(spark, folder, "source_districts")
    status = tasks.district_run_status(read_table(spark, folder, "task_states"), sources)
    listing = _listing(spark, folder).filter(F.col("root") == DEFAULT_LAYOUT.download_root)
    folders = audit.file_counts_by_folder(listing)
    return tasks.districts_to_rerun(status, sources, folders, FILES_PER_DISTRICT)


# Harmonise ------------------------------------------------------------------------------


def harmonise_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Harmonise all districts, validate, write, and return the written rows."""
    pop = read_population(spark, folder)
    lk = read_lookups(spark, folder)
    out = new_output_dir(spark, "harmonised")
    result = harmonise_plan.harmonise(spark, pop, lk, out)
    return harmonise_plan.harmonised_view(result.tables)


def _harmonised(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Harmonised tables of all kinds, payload included, without writing."""
    return harmonise_plan.harmonised_tables(read_population(spark, folder), read_lookups(spark, folder))


def people_with_households(spark: SparkSession, folder: str) -> DataFrame:
    """Harmonised assigned people with their household's attributes."""
    from .operators import linked

    t = _harmonised(spark, folder)
    return linked.people_with_households(t["person_assignment"], t["household_assignment"])


def household_heads(spark: SparkSession, folder: str) -> DataFrame:
    """Harmonised households with their head's age and sex."""
    from .operators import linked

    t = _harmonised(spark, folder)
    return linked.household_heads(t["person_assignment"], t["household_assignment"])


def household_rosters(spark: SparkSession, folder: str) -> DataFrame:
    """Harmonised households with their members, written by country and year; people without one go to a table of their own."""
    from .operators import linked
    from .sinks.population import write_cells

    t, out = _harmonised(spark, folder), new_output_dir(spark, "rosters")
    people, households = stored(t["person_assignment"]), stored(t["household_assignment"])
    rosters = stored(linked.household_rosters(people, households))
    for name, rows in (("households", rosters), ("unhoused_people", linked.people_without_household(people, households))):
        write_cells(rows.withColumn("country", country_of("district")), f"{out}/{name}", ("country", "year"), joined=True)
    return rosters


def restore_former_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Merged people and households under their former districts and ids, written by former district and year."""
    from .operators.restore import former_ids, restored
    from .sinks.population import write_cells

    pop, cmap = read_population(spark, folder), _code_map(spark, folder)
    merged = harmonise_plan.merged_tables(pop, cmap, kinds=ASSIGNED)
    former, out, parts = former_ids(pop, cmap, SNAPSHOT_YEARS), new_output_dir(spark, "restored"), []
    for k in ASSIGNED:
        rows = stored(restored(merged[k.name].drop("source_district", "source_row_pos"), k, former))
        before = {"district": F.col("source_district"), k.id_col: F.col("former_id"), k.link_col: F.col("former_link")}
        write_cells(rows.select(*(before.get(c, F.col(c)).alias(c) for c in pop.table(k.name).columns)), f"{out}/{k.name}", ("district", "year"))
        parts.append(rows.select(F.lit(k.name).alias("kind"), "district", "year", "row_pos", "source_district", "former_id", "former_link"))
    return _union(parts)


# Writers and publishing ------------------------------------------------------------------


def sink_population(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four population tables partitioned by district and year."""
    from .sinks.population import sink_population as sink

    pop = read_population(spark, folder)
    return sink(spark, {k.name: pop.table(k.name) for k in KINDS}, new_output_dir(spark, "population"))


def sink_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver the output of every district whose simulation task succeeded."""
    from .sinks.population import sink_by_district as deliver

    pop = read_population(spark, folder)
    status = tasks.district_run_status(
        read_table(spark, folder, "task_states"), read_table(spark, folder, "source_districts")
    )
    ok = status.filter(F.col("status") == "succeeded").select("district")
    return deliver(spark, {k.name: pop.table(k.name) for k in KINDS}, ok, new_output_dir(spark, "delivered"))


def export_flat_files(spark: SparkSession, folder: str) -> DataFrame:
    """Harmonised output as one named CSV file per kind, district and year."""
    from .sinks.population import export_flat_files as export

    tables = harmonise_plan.validated_tables(spark, read_population(spark, folder), read_lookups(spark, folder))
    return export(spark, tables, new_output_dir(spark, "exported"))


def publish_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Harmonised snapshot-year output laid out by country, year and district."""
    from .plans.publish import publish_country_year as publish

    tables = harmonise_plan.validated_tables(spark, read_population(spark, folder), read_lookups(spark, folder))
    return publish(spark, tables, new_output_dir(spark, "published"))


def _publish_plan(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.publish import publish_plan

    return publish_plan(_listing(spark, folder), DEFAULT_LAYOUT.sim_output_root, DEFAULT_LAYOUT.published_root,
                        DEFAULT_LAYOUT.sim_data_dir)


def publish_incremental(spark: SparkSession, folder: str, dry_run: bool = True) -> DataFrame:
    """Plan of the update-only copy of snapshot-year simulation files, carried out unless ``dry_run``."""
    from .plans.publish import perform_publish

    plan = _publish_plan(spark, folder)
    if not dry_run:
        perform_publish(plan, f"{new_output_dir(spark, 'published')}/ledger")
    return plan.select("source_path", "target_path", "country", "year", "action")


def refresh_rerun_districts(spark: SparkSession, folder: str, published: str | None = None) -> DataFrame:
    """Target districts made stale by re-simulated source districts, after harmonising and publishing them again."""
    from .plans.publish import refresh_published, refresh_targets

    newer = _publish_plan(spark, folder).filter(F.col("action") == "newer")
    stale = small_table(refresh_targets(newer, _members(spark, folder)))
    districts = sorted({r.district for r in stale.select("district").collect()})
    if districts:
        refresh_published(
            spark, read_population(spark, folder), read_lookups(spark, folder), districts, published or new_output_dir(spark, "published")
        )
    return stale


def release_population(spark: SparkSession, folder: str) -> DataFrame:
    """Release every complete and faultless district-year; tell why the others are held back."""
    from .plans.release import release_population as release

    done = release(
        spark, read_population(spark, folder), read_lookups(spark, folder), read_table(spark, folder, "task_states"),
        new_output_dir(spark, "released"),
    )
    return done.report


def harmonise_dry_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of current and planned mergers with the input rows that cause them."""
    return harmonise_plan.dry_run_report(
        read_population(spark, folder), read_lookups(spark, folder), read_table(spark, folder, "planned_changes")
    )


# Streaming -----------------------------------------------------------------------------------


def _run_stream(spark: SparkSession, start, schema: str, output: str | None) -> DataFrame:
    """Run a monitor over what is there; with the ``output`` of an earlier run it goes on from there."""
    from .sinks.files import exists
    from .streaming.monitor import read_result

    out = output or new_output_dir(spark, "stream")
    start(f"{out}/checkpoint", f"{out}/result").awaitTermination()
    return read_result(spark, f"{out}/result") if exists(spark, f"{out}/result") else spark.createDataFrame([], schema)


def monitor_task_states(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Tasks per job and phase, maintained from the streamed task log."""
    from .streaming.monitor import monitor_task_states as monitor

    return _run_stream(spark, lambda cp, res: monitor(spark, folder, "task_states*.parquet", cp, res),
                       "job_id string, phase string, tasks long", output)


def stream_download_progress(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Files per download folder, maintained from the streamed listing."""
    from .streaming.monitor import stream_download_progress as track

    return _run_stream(
        spark,
        lambda cp, res: track(spark, folder, "file_listing*.parquet", DEFAULT_LAYOUT.download_root,
                              FILES_PER_DISTRICT, cp, res),
        "folder string, files long, complete boolean, last_modified timestamp",
        output,
    )


def stream_ready_districts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Current districts that can be harmonised already, maintained from the streamed task log."""
    from .streaming.monitor import stream_ready_districts as track

    members, targets = _members(spark, folder), read_table(spark, folder, "target_districts")
    return _run_stream(
        spark,
        lambda cp, res: track(spark, folder, "task_states*.parquet", members, targets, cp, res),
        "district string, constituents long, succeeded long, ready boolean, ready_at timestamp",
        output,
    )


def harmonise_resume(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Resumable harmonise run; with the ``output`` of a stopped run it goes on there. Returns all committed rows."""
    from .plans.resume import harmonise_resumable

    tables = harmonise_resumable(
        spark, read_population(spark, folder), read_lookups(spark, folder), output or new_output_dir(spark, "resumable")
    )
    return harmonise_plan.harmonised_view(tables)


def harmonise_resume_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Batches, cells and rows that each resumable run has committed, and what is still to do."""
    from .plans.resume import resume_progress

    return resume_progress(read_table(spark, folder, "harmonise_ledger"), read_table(spark, folder, "target_districts"))
