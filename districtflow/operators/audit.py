"""Completeness audits of published output, driven by a file manifest.

All audits compare per cell (district, year, kind) rather than comparing
totals, so a duplicate file can never hide a missing one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import BASE_HOUSEHOLD_FILE, FILES_PER_DISTRICT, SNAPSHOT_YEARS
from ..sources.kinds import KINDS
from ..sources.manifest import file_entries
from ..errors import AuditFailedError
from ..functions.filenames import format_file_name

ASSIGNED_FILE_KINDS = ("ass", "ass_hh")


def assigned_files(manifest: DataFrame) -> DataFrame:
    return manifest.filter(F.col("kind").isin(list(ASSIGNED_FILE_KINDS)))


def select_snapshots(manifest: DataFrame, years: Sequence[int] = SNAPSHOT_YEARS, assigned_only: bool = True) -> DataFrame:
    """Manifest files of the snapshot years, optionally of assigned kinds only."""
    keep = F.col("year").isin(list(years))
    if assigned_only:
        keep = keep & F.col("kind").startswith("ass")
    return manifest.filter(keep).select("path", "kind", "district", "year")


def audit_coverage(manifest: DataFrame, targets: DataFrame) -> DataFrame:
    """Assigned files per target district; districts without any are flagged."""
    counts = assigned_files(manifest).groupBy("district").agg(F.count(F.lit(1)).alias("assigned_files"))
    return targets.join(counts, targets["code"] == counts["district"], "left").select(
        "code",
        "country",
        F.coalesce("assigned_files", F.lit(0)).cast("long").alias("assigned_files"),
        F.coalesce(F.col("assigned_files") == 0, F.lit(True)).alias("missing"),
    )


def audit_expected_grid(manifest: DataFrame, targets: DataFrame, years: Sequence[int] = SNAPSHOT_YEARS) -> DataFrame:
    """Expected cells with their file count and status; unexpected files too."""
    expected = targets.select(
        F.col("code").alias("district"),
        F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("year"),
    ).select("district", "year", F.explode(F.array(*[F.lit(k) for k in ASSIGNED_FILE_KINDS])).alias("kind"))
    expected = expected.withColumn("_expected", F.lit(True))
    counts = assigned_files(manifest).groupBy("district", "year", "kind").agg(F.count(F.lit(1)).alias("files"))
    joined = expected.join(counts, ["district", "year", "kind"], "full")
    files = F.coalesce("files", F.lit(0)).cast("long")
    status = (
        F.when(F.col("_expected").isNull(), "unexpected")
        .when(files == 0, "missing")
        .when(files == 1, "ok")
        .otherwise("duplicate")
    )
    return joined.select("district", F.col("year").cast("int"), "kind", files.alias("files"), status.alias("status"))


def audit_empty_files(manifest: DataFrame) -> DataFrame:
    """Assigned files of zero bytes (a header-only file is not empty)."""
    return assigned_files(manifest).filter(F.col("size_bytes") == 0).select("path", "district", "year", "kind")


def audit_file_counts(listing: DataFrame, root: str, expected: int = FILES_PER_DISTRICT) -> DataFrame:
    """Top-level folders of ``root`` whose recursive file count is not ``expected``."""
    at_root = listing.filter(F.col("root") == root)
    folders = (
        at_root.filter((F.col("entry_type") == "dir") & ~F.col("rel_path").contains("/"))
        .select(F.col("rel_path").alias("folder"))
        .distinct()
    )
    files = file_counts_by_folder(at_root)
    return (
        folders.join(files, "folder", "left")
        .select("folder", F.coalesce("files", F.lit(0)).cast("long").alias("files"))
        .filter(F.col("files") != expected)
    )


def file_counts_by_folder(listing: DataFrame) -> DataFrame:
    """Distinct file entries below each top-level folder, at any depth."""
    return (
        file_entries(listing)
        .filter(F.col("rel_path").contains("/"))
        .groupBy(F.substring_index("rel_path", "/", 1).alias("folder"))
        .agg(F.count(F.lit(1)).alias("files"), F.max("modified_at").alias("last_modified"))
    )


def root_overlap(manifest: DataFrame, roots: Sequence[str]) -> DataFrame:
    """Districts whose files appear under more than one of ``roots``."""
    n = len(set(roots))
    per = (
        manifest.filter(F.col("district").isNotNull() & F.col("root").isin(list(roots)))
        .groupBy("district")
        .agg(F.count_distinct("root").alias("roots"))
    )
    return per.filter(F.col("roots") >= 2).select(
        "district", F.col("roots").cast("long"), (F.col("roots") == n).alias("in_all_roots")
    )


def expected_sim_files(sources: DataFrame) -> DataFrame:
    """The output file names one complete simulation of each district writes."""
    names = []
    for kind in KINDS:
        for y in kind.years:
            names.append(format_file_name(kind.file_prefix, kind.resolution, kind.variant, F.col("code"), F.lit(y)))
    base = F.format_string(BASE_HOUSEHOLD_FILE.replace("{district}", "%s"), F.col("code"))
    names.append(base)
    return sources.select(F.col("code").alias("district"), F.explode(F.array(*names)).alias("file_name"))


def missing_sim_outputs(listing: DataFrame, sources: DataFrame, root: str, data_dir: str) -> DataFrame:
    """Expected simulation outputs absent from the flat output folder."""
    prefix = data_dir.rstrip("/") + "/"
    present = (
        file_entries(listing.filter(F.col("root") == root))
        .filter(F.col("rel_path").startswith(prefix))
        .select(F.expr(f"substring(rel_path, {len(prefix) + 1})").alias("file_name"))
        .filter(~F.col("file_name").contains("/"))
        .distinct()
    )
    return expected_sim_files(sources).join(present, "file_name", "left_anti").select("district", "file_name")


def audit_published(manifest: DataFrame, targets: DataFrame, roots: Sequence[str]) -> DataFrame:
    """One line per audit check with its violation count and verdict."""
    coverage = audit_coverage(manifest, targets)
    grid = audit_expected_grid(manifest, targets)
    target_codes = targets.select(F.col("code").alias("district"))
    empty = audit_empty_files(manifest).join(target_codes, "district", "left_semi")
    shared = root_overlap(manifest, roots)
    checks = [
        ("missing_district", coverage.filter("missing")),
        ("grid", grid.filter((F.col("status") != "ok") & (F.col("status") != "unexpected"))),
        ("empty_file", empty),
        ("shared_district", shared),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check"), "violations") for name, df in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check", F.col("violations").cast("long"), (F.col("violations") == 0).alias("passed"))


def require_published(report: DataFrame, coverage: DataFrame) -> None:
    """Print the files found for each district, then raise :class:`AuditFailedError` if a check failed."""
    coverage.orderBy("code").show(coverage.count(), truncate=False)
    failed = [f"{r.check} ({r.violations})" for r in report.where("not passed").orderBy("check").collect()]
    if failed:
        raise AuditFailedError(f"failed checks: {', '.join(failed)}")


# Reference SQL (DuckDB, over the listing and lookup tables) for the audits
# with the default layout; the test suite compares the operators with it.

_ROOTS = "('/srv/popsim/collated/main', '/srv/popsim/collated/extra_west', '/srv/popsim/collated/extra_north')"
_PATTERN = r"^(ass_hh|ssm_hh|ass|ssm)_([A-Z][0-9]{8})_([A-Z]+[0-9]{2})(_([a-z]+))?_([0-9]{4})(_2)?\.csv$"

PARSE_FILE_NAMES_SQL = f"""
WITH f AS (SELECT DISTINCT root, rel_path, regexp_extract(rel_path, '[^/]*$') AS file_name
           FROM file_listing WHERE entry_type = 'file'),
g AS (SELECT *, regexp_matches(file_name, '{_PATTERN}') AS ok FROM f WHERE file_name LIKE '%.csv')
SELECT root, rel_path, file_name,
  CASE WHEN ok THEN regexp_extract(file_name, '{_PATTERN}', 1) END AS kind,
  CASE WHEN ok THEN regexp_extract(file_name, '{_PATTERN}', 2) END AS district,
  CASE WHEN ok THEN regexp_extract(file_name, '{_PATTERN}', 3) END AS resolution,
  CASE WHEN ok THEN nullif(regexp_extract(file_name, '{_PATTERN}', 5), '') END AS variant,
  CASE WHEN ok THEN CAST(regexp_extract(file_name, '{_PATTERN}', 6) AS INTEGER) END AS year,
  CASE WHEN ok THEN regexp_extract(file_name, '{_PATTERN}', 7) <> '' END AS copy,
  ok AS parsed
FROM g"""

MANIFEST_CTE = f"""
manifest AS (
  SELECT root, root || '/' || rel_path AS path, regexp_replace(file_name, '\\.csv$', '') AS file_name,
         kind, district, year, size_bytes, modified_at
  FROM (
    SELECT DISTINCT root, rel_path, size_bytes, modified_at, regexp_extract(rel_path, '[^/]*$') AS file_name,
      CASE WHEN regexp_matches(regexp_extract(rel_path, '[^/]*$'), '{_PATTERN}')
           THEN regexp_extract(regexp_extract(rel_path, '[^/]*$'), '{_PATTERN}', 1) END AS kind,
      CASE WHEN regexp_matches(regexp_extract(rel_path, '[^/]*$'), '{_PATTERN}')
           THEN regexp_extract(regexp_extract(rel_path, '[^/]*$'), '{_PATTERN}', 2) END AS district,
      CASE WHEN regexp_matches(regexp_extract(rel_path, '[^/]*$'), '{_PATTERN}')
           THEN CAST(regexp_extract(regexp_extract(rel_path, '[^/]*$'), '{_PATTERN}', 6) AS INTEGER) END AS year
    FROM file_listing
    WHERE entry_type = 'file' AND root IN {_ROOTS} AND len(string_split(rel_path, '/')) = 3
      AND rel_path LIKE '%.csv')
),
assigned AS (SELECT * FROM manifest WHERE kind IN ('ass', 'ass_hh'))"""

SCAN_MANIFEST_SQL = f"WITH {MANIFEST_CTE} SELECT * FROM manifest"

SELECT_SNAPSHOTS_SQL = f"""WITH {MANIFEST_CTE}
SELECT path, kind, district, year FROM manifest
WHERE year IN (2012, 2020, 2022, 2032, 2039) AND kind LIKE 'ass%'"""

AUDIT_COVERAGE_SQL = f"""WITH {MANIFEST_CTE}
SELECT t.code, t.country, (SELECT count(*) FROM assigned a WHERE a.district = t.code) AS assigned_files,
  (SELECT count(*) FROM assigned a WHERE a.district = t.code) = 0 AS missing
FROM target_districts t"""

AUDIT_EXPECTED_GRID_SQL = f"""WITH {MANIFEST_CTE},
grid AS (SELECT t.code AS district, y.year, k.kind FROM target_districts t
         CROSS JOIN (SELECT unnest([2012, 2020, 2022, 2032, 2039]) AS year) y
         CROSS JOIN (SELECT unnest(['ass', 'ass_hh']) AS kind) k),
counts AS (SELECT district, year, kind, count(*) AS files FROM assigned GROUP BY ALL)
SELECT g.district, CAST(g.year AS INTEGER) AS year, g.kind, coalesce(c.files, 0) AS files,
  CASE coalesce(c.files, 0) WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'duplicate' END AS status
FROM grid g LEFT JOIN counts c USING (district, year, kind)
UNION ALL
SELECT c.district, c.year, c.kind, c.files, 'unexpected' FROM counts c
WHERE NOT EXISTS (SELECT 1 FROM grid g WHERE g.district = c.district AND g.year = c.year AND g.kind = c.kind)"""

AUDIT_EMPTY_FILES_SQL = f"""WITH {MANIFEST_CTE}
SELECT path, district, year, kind FROM assigned WHERE size_bytes = 0"""

AUDIT_FILE_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT root, rel_path, entry_type FROM file_listing
           WHERE root = '/srv/popsim/downloads/batch-2026-05-11-09-30-12'),
folders AS (SELECT DISTINCT rel_path AS folder FROM r WHERE entry_type = 'dir' AND rel_path NOT LIKE '%/%'),
counts AS (SELECT f.folder, (SELECT count(*) FROM r WHERE r.entry_type = 'file'
                              AND starts_with(r.rel_path, f.folder || '/')) AS files FROM folders f)
SELECT folder, files FROM counts WHERE files <> 69"""

ROOT_OVERLAP_SQL = f"""WITH {MANIFEST_CTE}
SELECT district, count(DISTINCT root) AS roots, count(DISTINCT root) = 3 AS in_all_roots
FROM manifest WHERE district IS NOT NULL GROUP BY district HAVING count(DISTINCT root) >= 2"""

MISSING_SIM_OUTPUTS_SQL = """
WITH expected AS (
  SELECT s.code AS district, 'ssm_' || s.code || '_MSOA11_ppp_' || y.year || '.csv' AS file_name
  FROM source_districts s CROSS JOIN (SELECT unnest(range(2011, 2040)) AS year) y
  UNION ALL SELECT s.code, 'ssm_hh_' || s.code || '_OA11_' || y.year || '.csv'
  FROM source_districts s CROSS JOIN (SELECT unnest(range(2011, 2040)) AS year) y
  UNION ALL SELECT s.code, 'ass_' || s.code || '_MSOA11_' || y.year || '.csv'
  FROM source_districts s CROSS JOIN (SELECT unnest([2012, 2020, 2022, 2032, 2039]) AS year) y
  UNION ALL SELECT s.code, 'ass_hh_' || s.code || '_OA11_' || y.year || '.csv'
  FROM source_districts s CROSS JOIN (SELECT unnest([2012, 2020, 2022, 2032, 2039]) AS year) y
  UNION ALL SELECT s.code, 'hh_' || s.code || '_OA11_2011.csv' FROM source_districts s
)
SELECT e.district, e.file_name FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM file_listing f WHERE f.root = '/srv/popsim/sim_output' AND f.entry_type = 'file'
                  AND f.rel_path = 'simulation/data/' || e.file_name)"""

AUDIT_PUBLISHED_SQL = f"""WITH {MANIFEST_CTE},
grid AS (SELECT t.code AS district, y.year, k.kind FROM target_districts t
         CROSS JOIN (SELECT unnest([2012, 2020, 2022, 2032, 2039]) AS year) y
         CROSS JOIN (SELECT unnest(['ass', 'ass_hh']) AS kind) k),
checks AS (
  SELECT 'missing_district' AS "check",
    (SELECT count(*) FROM target_districts t WHERE NOT EXISTS (SELECT 1 FROM assigned a WHERE a.district = t.code))
      AS violations
  UNION ALL SELECT 'grid', (SELECT count(*) FROM grid g WHERE (SELECT count(*) FROM assigned a
      WHERE a.district = g.district AND a.year = g.year AND a.kind = g.kind) <> 1)
  UNION ALL SELECT 'empty_file', (SELECT count(*) FROM assigned a
      WHERE a.size_bytes = 0 AND a.district IN (SELECT code FROM target_districts))
  UNION ALL SELECT 'shared_district', (SELECT count(*) FROM (SELECT district FROM manifest
      WHERE district IS NOT NULL GROUP BY district HAVING count(DISTINCT root) >= 2))
)
SELECT "check", violations, violations = 0 AS passed FROM checks"""

STREAM_DOWNLOAD_PROGRESS_SQL = """
WITH r AS (SELECT DISTINCT root, rel_path, entry_type, modified_at FROM file_listing
           WHERE root = '/srv/popsim/downloads/batch-2026-05-11-09-30-12'),
folders AS (SELECT DISTINCT rel_path AS folder FROM r WHERE entry_type = 'dir' AND rel_path NOT LIKE '%/%')
SELECT f.folder,
  (SELECT count(DISTINCT rel_path) FROM r WHERE r.entry_type = 'file' AND starts_with(r.rel_path, f.folder || '/'))
    AS files,
  (SELECT count(DISTINCT rel_path) FROM r WHERE r.entry_type = 'file' AND starts_with(r.rel_path, f.folder || '/'))
    >= 69 AS complete,
  (SELECT max(modified_at) FROM r WHERE r.entry_type = 'file' AND starts_with(r.rel_path, f.folder || '/'))
    AS last_modified
FROM folders f"""

PUBLISH_INCREMENTAL_SQL = """
WITH src AS (SELECT DISTINCT rel_path, size_bytes, modified_at, substr(rel_path, 17) AS name FROM file_listing
             WHERE root = '/srv/popsim/sim_output' AND entry_type = 'file' AND starts_with(rel_path, 'simulation/data/')
               AND position('/' IN substr(rel_path, 17)) = 0),
combos AS (SELECT * FROM (VALUES ('E', 'England'), ('W', 'Wales'), ('S', 'Scotland')) c(letter, country)
           CROSS JOIN (SELECT unnest([2012, 2020, 2022, 2032, 2039]) AS year)),
cand AS (SELECT s.*, c.country, c.year FROM src s JOIN combos c ON s.name GLOB '*_' || c.letter || '*_' || c.year || '.csv'),
tgt AS (SELECT DISTINCT rel_path, size_bytes, modified_at FROM file_listing
        WHERE root = '/srv/popsim/collated/main' AND entry_type = 'file')
SELECT '/srv/popsim/sim_output/' || c.rel_path AS source_path,
  '/srv/popsim/collated/main/' || c.country || '/' || c.year || '/' || c.name AS target_path,
  c.country, CAST(c.year AS INTEGER) AS year,
  CASE WHEN t.rel_path IS NULL THEN 'new' WHEN c.modified_at > t.modified_at THEN 'newer'
       WHEN c.modified_at = t.modified_at AND c.size_bytes IS DISTINCT FROM t.size_bytes THEN 'size'
       ELSE 'skip' END AS action
FROM cand c LEFT JOIN tgt t ON t.rel_path = c.country || '/' || c.year || '/' || c.name"""
