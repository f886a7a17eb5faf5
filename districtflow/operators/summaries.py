"""Population summaries on current boundaries.

A target district's rows are those of its constituents (its predecessors
when it is a changed district, else itself) in the same year. Each summary
first aggregates per source district and year (a partial aggregation that
shrinks the fact tables to one row per cell or per group) and only then
joins the small constituent table, so the join never touches fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import PROJECTION_YEARS, SNAPSHOT_YEARS, UNASSIGNED


def merged_district_summary(merged_people: DataFrame) -> DataFrame:
    """People, unassigned people, occupied households and pid range per merged cell."""
    link = F.col("hid")
    return merged_people.groupBy("district", F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("people"),
        F.count(F.when(link == UNASSIGNED, 1)).alias("unassigned"),
        F.count_distinct(F.when(link != UNASSIGNED, link)).alias("occupied_households"),
        F.min("pid").alias("min_pid"),
        F.max("pid").alias("max_pid"),
    )


def _on_targets(per_source: DataFrame, members: DataFrame) -> DataFrame:
    """Attach target districts to per-source aggregates (members is small)."""
    m = members.select(F.col("source").alias("district"), "target")
    return per_source.join(m, "district")


def _grid(targets: DataFrame, years: Sequence[int]) -> DataFrame:
    return targets.select(
        F.col("code").alias("district"), F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("year")
    )


def population_by_district_year(
    people: DataFrame, households: DataFrame, members: DataFrame, targets: DataFrame
) -> DataFrame:
    years = list(PROJECTION_YEARS)
    p = people.filter(F.col("year").isin(years)).groupBy("district", "year").agg(F.count(F.lit(1)).alias("people"))
    h = households.filter(F.col("year").isin(years)).groupBy("district", "year").agg(
        F.count(F.lit(1)).alias("households")
    )
    per_source = p.join(h, ["district", "year"], "full")
    per_target = (
        _on_targets(per_source, members)
        .groupBy("target", "year")
        .agg(F.sum("people").alias("people"), F.sum("households").alias("households"))
        .withColumnRenamed("target", "district")
    )
    return _grid(targets, years).join(per_target, ["district", "year"], "left").select(
        "district",
        F.col("year").cast("int"),
        F.coalesce("people", F.lit(0)).cast("long").alias("people"),
        F.coalesce("households", F.lit(0)).cast("long").alias("households"),
    )


def population_change(people: DataFrame, members: DataFrame, targets: DataFrame) -> DataFrame:
    years = list(PROJECTION_YEARS)
    p = people.filter(F.col("year").isin(years)).groupBy("district", "year").agg(F.count(F.lit(1)).alias("people"))
    per_target = (
        _on_targets(p, members).groupBy("target", "year").agg(F.sum("people").alias("people"))
        .withColumnRenamed("target", "district")
    )
    full = _grid(targets, years).join(per_target, ["district", "year"], "left").withColumn(
        "people", F.coalesce("people", F.lit(0)).cast("long")
    )
    prev = Window.partitionBy("district").orderBy("year")
    out = full.withColumn("previous", F.lag("people").over(prev)).filter(F.col("year") > years[0])
    change = F.col("people") - F.col("previous")
    return out.select(
        "district",
        F.col("year").cast("int"),
        "people",
        F.col("previous").cast("long"),
        change.cast("long").alias("change"),
        F.when(F.col("previous") == 0, F.lit(None)).otherwise(100.0 * change / F.col("previous")).alias("change_pct"),
    )


def population_by_area(people: DataFrame, members: DataFrame) -> DataFrame:
    years = list(SNAPSHOT_YEARS)
    hid = F.col("hid")
    per_source = (
        people.filter(F.col("year").isin(years))
        .groupBy("district", "year", "area")
        .agg(
            F.count(F.lit(1)).alias("people"),
            F.count_distinct(F.when(hid != UNASSIGNED, hid)).alias("households"),
        )
    )
    return (
        _on_targets(per_source, members)
        .groupBy("target", "year", "area")
        .agg(F.sum("people").alias("people"), F.sum("households").alias("households"))
        .select(
            F.col("target").alias("district"),
            F.col("year").cast("int"),
            "area",
            F.col("people").cast("long"),
            F.col("households").cast("long"),
        )
    )


def household_sizes(people: DataFrame, households: DataFrame, years: Sequence[int]) -> DataFrame:
    """Each household row with ``size``, its members in the same cell.

    Members are counted per ``(district, year, hid)`` before the join, so
    the join has one row per household on each side.
    """
    hid = F.col("hid")
    members = (
        people.filter(F.col("year").isin(list(years)) & hid.isNotNull() & (hid != UNASSIGNED))
        .groupBy("district", "year", "hid")
        .agg(F.count(F.lit(1)).alias("size"))
    )
    hh = households.filter(F.col("year").isin(list(years)))
    keyed = hh.filter(hid.isNotNull() & (hid != UNASSIGNED))
    unkeyed = hh.filter(hid.isNull() | (hid == UNASSIGNED))
    sized = keyed.join(members, ["district", "year", "hid"], "left").withColumn(
        "size", F.coalesce("size", F.lit(0)).cast("long")
    )
    if "size" in unkeyed.columns:
        unkeyed = unkeyed.drop("size")
    return sized.unionByName(unkeyed.withColumn("size", F.lit(0).cast("long")))


def household_size_distribution(people: DataFrame, households: DataFrame, members: DataFrame) -> DataFrame:
    sized = household_sizes(people, households, SNAPSHOT_YEARS)
    per_source = sized.groupBy("district", "year", "size").agg(F.count(F.lit(1)).alias("households"))
    return (
        _on_targets(per_source, members)
        .groupBy("target", "year", "size")
        .agg(F.sum("households").alias("households"))
        .select(F.col("target").alias("district"), F.col("year").cast("int"), "size", F.col("households").cast("long"))
    )


def tenure_by_district(people: DataFrame, households: DataFrame, members: DataFrame) -> DataFrame:
    sized = household_sizes(people, households, SNAPSHOT_YEARS)
    per_source = sized.groupBy("district", "year", "tenure").agg(
        F.count(F.lit(1)).alias("households"), F.sum("size").alias("residents")
    )
    return (
        _on_targets(per_source, members)
        .groupBy("target", "year", "tenure")
        .agg(F.sum("households").alias("households"), F.sum("residents").alias("residents"))
        .select(
            F.col("target").alias("district"),
            F.col("year").cast("int"),
            F.col("tenure").cast("int"),
            F.col("households").cast("long"),
            F.col("residents").cast("long"),
        )
    )


def assignment_coverage(people: DataFrame, households: DataFrame, members: DataFrame, targets: DataFrame) -> DataFrame:
    years = list(SNAPSHOT_YEARS)
    hid = F.col("hid")
    p = people.filter(F.col("year").isin(years)).groupBy("district", "year").agg(
        F.count(F.lit(1)).alias("people"),
        F.count(F.when(hid != UNASSIGNED, 1)).alias("assigned"),
        F.count(F.when(hid == UNASSIGNED, 1)).alias("unassigned"),
        F.count(F.when(hid.isNull(), 1)).alias("null_links"),
    )
    sized = household_sizes(people, households, years)
    head = F.col("hrpid")
    h = sized.groupBy("district", "year").agg(
        F.count(F.lit(1)).alias("households"),
        F.count(F.when(head != UNASSIGNED, 1)).alias("with_head"),
        F.count(F.when(F.col("size") == 0, 1)).alias("empty"),
    )
    measures = ["people", "assigned", "unassigned", "null_links", "households", "with_head", "empty"]
    per_target = (
        _on_targets(p.join(h, ["district", "year"], "full"), members)
        .groupBy("target", "year")
        .agg(*[F.sum(m).alias(m) for m in measures])
        .withColumnRenamed("target", "district")
    )
    return _grid(targets, years).join(per_target, ["district", "year"], "left").select(
        "district", F.col("year").cast("int"), *[F.coalesce(m, F.lit(0)).cast("long").alias(m) for m in measures]
    )


def age_sex_profile(people: DataFrame, members: DataFrame) -> DataFrame:
    years = list(PROJECTION_YEARS)
    age = F.col("age")
    band = F.when(age.isNull(), F.lit(None)).when(age >= 85, 85).otherwise(F.floor(age / 5) * 5).cast("int")
    per_source = (
        people.filter(F.col("year").isin(years))
        .groupBy("district", "year", "sex", band.alias("age_band"))
        .agg(F.count(F.lit(1)).alias("people"))
    )
    return (
        _on_targets(per_source, members)
        .groupBy("target", "year", "sex", "age_band")
        .agg(F.sum("people").alias("people"))
        .select(
            F.col("target").alias("district"),
            F.col("year").cast("int"),
            F.col("sex").cast("int"),
            "age_band",
            F.col("people").cast("long"),
        )
    )


def communal_establishments(households: DataFrame, members: DataFrame) -> DataFrame:
    years = list(PROJECTION_YEARS)
    size = F.col("communal_size")
    per_source = (
        households.filter(F.col("year").isin(years) & (size >= 0))
        .groupBy("district", "year")
        .agg(F.count(F.lit(1)).alias("establishments"), F.sum(size).alias("places"))
    )
    return (
        _on_targets(per_source, members)
        .groupBy("target", "year")
        .agg(F.sum("establishments").alias("establishments"), F.sum("places").alias("places"))
        .select(
            F.col("target").alias("district"),
            F.col("year").cast("int"),
            F.col("establishments").cast("long"),
            F.col("places").cast("long"),
        )
    )


# Reference SQL (DuckDB) for the summaries; the test suite compares the
# operators with it.

def _summary_sql(body: str) -> str:
    from .crosswalk import CODE_MAP_CTE

    return f"WITH {CODE_MAP_CTE}, {body}"


_PROJ = "(SELECT unnest(range(2011, 2040)) AS year)"
_SNAPS = "(SELECT unnest([2012, 2020, 2022, 2032, 2039]) AS year)"

POPULATION_BY_DISTRICT_YEAR_SQL = _summary_sql(f"""
grid AS (SELECT t.code AS district, y.year FROM target_districts t CROSS JOIN {_PROJ} y)
SELECT g.district, CAST(g.year AS INTEGER) AS year,
  (SELECT count(*) FROM person_projection p JOIN members m ON p.district = m.source
   WHERE m.target = g.district AND p.year = g.year) AS people,
  (SELECT count(*) FROM household_projection h JOIN members m ON h.district = m.source
   WHERE m.target = g.district AND h.year = g.year) AS households
FROM grid g""")

POPULATION_CHANGE_SQL = _summary_sql(f"""
grid AS (SELECT t.code AS district, y.year FROM target_districts t CROSS JOIN {_PROJ} y),
pp AS (SELECT g.district, g.year, (SELECT count(*) FROM person_projection p JOIN members m ON p.district = m.source
   WHERE m.target = g.district AND p.year = g.year) AS people FROM grid g)
SELECT a.district, CAST(a.year AS INTEGER) AS year, a.people, b.people AS previous, a.people - b.people AS change,
  CASE WHEN b.people = 0 THEN NULL ELSE 100.0 * (a.people - b.people) / b.people END AS change_pct
FROM pp a JOIN pp b ON a.district = b.district AND b.year = a.year - 1""")

POPULATION_BY_AREA_SQL = _summary_sql("""
x AS (SELECT m.target AS district, p.year, p.area, p.district AS src, p.hid
      FROM person_assignment p JOIN members m ON p.district = m.source
      WHERE p.year IN (2012, 2020, 2022, 2032, 2039))
SELECT district, CAST(year AS INTEGER) AS year, area, count(*) AS people,
  count(DISTINCT (src, hid)) FILTER (WHERE hid IS NOT NULL AND hid <> -1) AS households
FROM x GROUP BY district, year, area""")

_SIZED = """
sized AS (
  SELECT m.target AS district, h.year, h.tenure, h.hrpid, h.hid,
    (SELECT count(*) FROM person_assignment p WHERE p.district = h.district AND p.year = h.year AND p.hid = h.hid
     AND p.hid <> -1) AS size
  FROM household_assignment h JOIN members m ON h.district = m.source
  WHERE h.year IN (2012, 2020, 2022, 2032, 2039)
)"""

HOUSEHOLD_SIZE_DISTRIBUTION_SQL = _summary_sql(_SIZED + """
SELECT district, CAST(year AS INTEGER) AS year, CAST(size AS BIGINT) AS size, count(*) AS households
FROM sized GROUP BY district, year, size""")

TENURE_BY_DISTRICT_SQL = _summary_sql(_SIZED + """
SELECT district, CAST(year AS INTEGER) AS year, tenure, count(*) AS households, CAST(sum(size) AS BIGINT) AS residents
FROM sized GROUP BY district, year, tenure""")

ASSIGNMENT_COVERAGE_SQL = _summary_sql(_SIZED + f""",
grid AS (SELECT t.code AS district, y.year FROM target_districts t CROSS JOIN {_SNAPS} y),
ppl AS (SELECT m.target AS district, p.year, count(*) AS people,
          count(*) FILTER (WHERE p.hid <> -1) AS assigned, count(*) FILTER (WHERE p.hid = -1) AS unassigned,
          count(*) FILTER (WHERE p.hid IS NULL) AS null_links
        FROM person_assignment p JOIN members m ON p.district = m.source GROUP BY 1, 2),
hh AS (SELECT district, year, count(*) AS households, count(*) FILTER (WHERE hrpid <> -1) AS with_head,
          count(*) FILTER (WHERE size = 0) AS empty FROM sized GROUP BY 1, 2)
SELECT g.district, CAST(g.year AS INTEGER) AS year,
  coalesce(p.people, 0) AS people, coalesce(p.assigned, 0) AS assigned, coalesce(p.unassigned, 0) AS unassigned,
  coalesce(p.null_links, 0) AS null_links, coalesce(h.households, 0) AS households,
  coalesce(h.with_head, 0) AS with_head, coalesce(h.empty, 0) AS empty
FROM grid g LEFT JOIN ppl p ON p.district = g.district AND p.year = g.year
LEFT JOIN hh h ON h.district = g.district AND h.year = g.year""")

AGE_SEX_PROFILE_SQL = _summary_sql("""
x AS (SELECT m.target AS district, p.year, p.sex,
        CASE WHEN p.age IS NULL THEN NULL WHEN p.age >= 85 THEN 85 ELSE CAST(floor(p.age / 5) * 5 AS INTEGER) END
          AS age_band
      FROM person_projection p JOIN members m ON p.district = m.source WHERE p.year BETWEEN 2011 AND 2039)
SELECT district, CAST(year AS INTEGER) AS year, sex, CAST(age_band AS INTEGER) AS age_band, count(*) AS people
FROM x GROUP BY district, year, sex, age_band""")

COMMUNAL_ESTABLISHMENTS_SQL = _summary_sql("""
x AS (SELECT m.target AS district, h.year, h.communal_size
      FROM household_projection h JOIN members m ON h.district = m.source
      WHERE h.year BETWEEN 2011 AND 2039 AND h.communal_size >= 0)
SELECT district, CAST(year AS INTEGER) AS year, count(*) AS establishments,
  CAST(sum(communal_size) AS BIGINT) AS places FROM x GROUP BY district, year""")
