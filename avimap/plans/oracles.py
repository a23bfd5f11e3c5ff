"""Reference SQL (DuckDB dialect) stating what the reports return.

Each constant is a complete query over views named after the input tables
(``sightings``, ``zones``, ``checklists``, ``taxonomy``).  They share no code
with the Spark plans: containment is decided here by joining every candidate
point to every edge of its zone and counting ray crossings with ``GROUP BY``,
where the engine uses a grid index and higher-order functions.  Tests run
both and compare the results as multisets.
"""

from __future__ import annotations


def count_sql(c: str) -> str:
    """Normalised bird count of a raw count text column."""
    return (
        f"(CASE WHEN {c} IS NULL THEN 0 WHEN {c} = 'X' THEN 1 "
        f"WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+([.][0-9]*)?') "
        f"THEN TRY_CAST(regexp_extract(trim({c}, ' '), '^[+-]?[0-9]+') AS INTEGER) "
        f"WHEN regexp_full_match(trim({c}, ' '), '[+-]?[.][0-9]+') THEN 0 "
        "ELSE NULL END)"
    )


def day_sql(c: str) -> str:
    """Strict yyyy-MM-dd date of a text column."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN TRY_CAST({c} AS DATE) END)"
    )


def containment_ctes(points: str, prefix: str) -> str:
    """CTEs ``{prefix}_hits(rid, zone_id)`` for a CTE ``points(rid, x, y)``."""
    p = prefix
    return f"""
{p}_zp AS (SELECT zone_id, unnest(geometry) AS part, generate_subscripts(geometry, 1) AS pi
           FROM zones WHERE geometry IS NOT NULL),
{p}_zr AS (SELECT zone_id, pi, unnest(part) AS ring, generate_subscripts(part, 1) AS ri FROM {p}_zp),
{p}_zi AS (SELECT zone_id, pi, ri, ring, unnest(range(1, len(ring) + 1)) AS i FROM {p}_zr WHERE len(ring) > 0),
{p}_ze AS (SELECT zone_id, pi, ri, ring[i].x AS x1, ring[i].y AS y1,
                  ring[i % len(ring) + 1].x AS x2, ring[i % len(ring) + 1].y AS y2 FROM {p}_zi),
{p}_zb AS (SELECT zone_id, min(least(x1, x2)) AS xmin, max(greatest(x1, x2)) AS xmax,
                  min(least(y1, y2)) AS ymin, max(greatest(y1, y2)) AS ymax FROM {p}_ze GROUP BY zone_id),
{p}_cand AS (SELECT q.rid, q.x, q.y, b.zone_id FROM {points} q JOIN {p}_zb b
             ON q.x >= b.xmin AND q.x <= b.xmax AND q.y >= b.ymin AND q.y <= b.ymax
             WHERE NOT isnan(q.x) AND NOT isnan(q.y)),
{p}_ring AS (
  SELECT c.rid, c.zone_id, e.pi, e.ri,
    bool_or(c.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
            AND c.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
            AND (e.x2 - e.x1) * (c.y - e.y1) - (e.y2 - e.y1) * (c.x - e.x1) = 0) AS on_ring,
    sum(CASE WHEN (e.y1 > c.y) <> (e.y2 > c.y)
              AND CASE WHEN e.y2 > e.y1
                       THEN (e.x2 - e.x1) * (c.y - e.y1) - (e.y2 - e.y1) * (c.x - e.x1) > 0
                       ELSE (e.x2 - e.x1) * (c.y - e.y1) - (e.y2 - e.y1) * (c.x - e.x1) < 0 END
             THEN 1 ELSE 0 END) % 2 = 1 AS odd
  FROM {p}_cand c JOIN {p}_ze e ON c.zone_id = e.zone_id
  GROUP BY c.rid, c.zone_id, e.pi, e.ri),
{p}_part AS (
  SELECT rid, zone_id, pi,
    bool_or(ri = 1 AND (on_ring OR odd)) AS shell_in,
    bool_or(ri > 1 AND odd AND NOT on_ring) AS hole_in
  FROM {p}_ring GROUP BY rid, zone_id, pi),
{p}_hits AS (SELECT DISTINCT rid, zone_id FROM {p}_part WHERE shell_in AND NOT hole_in)"""


N = count_sql("observation_count")

# Every sighting row, numbered, with its parsed day and normalised count.
SIGHTING_ROWS = f"""
s AS (SELECT row_number() OVER () AS rid, *, {day_sql('observation_date')} AS obs_day, {N} AS n
      FROM sightings)"""

# The prepared table: one row per (sighting row, containing zone).
TAGGED_WITH = (
    "WITH "
    + SIGHTING_ROWS
    + ","
    + containment_ctes("s", "sg")
    + """,
t AS (SELECT s.x, s.y, s.obs_id, s.category, s.common_name, s.scientific_name,
             s.observation_count, s.obs_day AS observation_date, h.zone_id,
             s.last_edited, s.checklist_id, s.observer_id, s.n
      FROM s JOIN sg_hits h ON s.rid = h.rid)
"""
)

ZONE_TAGGING = (
    TAGGED_WITH
    + """SELECT x, y, obs_id, category, common_name, scientific_name, observation_count,
       observation_date, zone_id FROM t"""
)

COUNT_NORMALISE = (
    f"SELECT observation_count, {N} AS n FROM (SELECT DISTINCT observation_count FROM sightings)"
)

OBSERVATION_DATE_PARSE = (
    f"SELECT observation_date, {day_sql('observation_date')} AS observation_day "
    "FROM (SELECT DISTINCT observation_date FROM sightings)"
)

ZONE_TOTALS = TAGGED_WITH + "SELECT zone_id, CAST(SUM(n) AS BIGINT) AS total_observations FROM t GROUP BY zone_id"

DAILY_TOTALS_STORE = TAGGED_WITH + """
SELECT zone_id, common_name, observation_date, COUNT(*) AS n_rows, CAST(SUM(n) AS BIGINT) AS total_observations
FROM t GROUP BY ALL"""

SPECIES = "'Dusky Marsh Tovin'"

ZONE_SPECIES_TOTALS = (
    TAGGED_WITH
    + f"SELECT zone_id, CAST(SUM(n) AS BIGINT) AS species_observations FROM t WHERE common_name = {SPECIES} GROUP BY zone_id"
)

_SHARE = f"""
, z AS (SELECT zone_id, CAST(SUM(n) AS BIGINT) AS total_observations,
               CAST(COALESCE(SUM(CASE WHEN common_name = {SPECIES} THEN n END), 0) AS BIGINT) AS species_observations
        FROM t GROUP BY zone_id)
"""

ZONE_SPECIES_SHARE = (
    TAGGED_WITH
    + _SHARE
    + """SELECT zone_id, total_observations, species_observations,
       CASE WHEN total_observations > 0 THEN CAST(species_observations AS DOUBLE) / total_observations ELSE 0.0 END AS ratio
FROM z"""
)

ZONE_SPECIES_SHARE_LAYER = (
    TAGGED_WITH
    + _SHARE
    + """SELECT z.zone_id, zones.geometry,
       CASE WHEN total_observations > 0 THEN CAST(species_observations AS DOUBLE) / total_observations ELSE 0.0 END AS ratio
FROM z JOIN zones ON z.zone_id = zones.zone_id"""
)

ALL_SPECIES_ZONE_SHARES = (
    TAGGED_WITH
    + """, zt AS (SELECT zone_id, CAST(SUM(n) AS BIGINT) AS total_observations FROM t GROUP BY zone_id),
sp AS (SELECT zone_id, common_name, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS species_observations
       FROM t GROUP BY zone_id, common_name)
SELECT sp.zone_id, sp.common_name, sp.species_observations, zt.total_observations,
       CASE WHEN zt.total_observations > 0 THEN CAST(sp.species_observations AS DOUBLE) / zt.total_observations ELSE 0.0 END AS ratio
FROM sp JOIN zt ON sp.zone_id = zt.zone_id"""
)

ZONE_MONTHLY_SHARE = (
    TAGGED_WITH
    + f""", m AS (SELECT zone_id, CAST(date_trunc('month', observation_date) AS DATE) AS month,
              CAST(SUM(n) AS BIGINT) AS total,
              CAST(COALESCE(SUM(CASE WHEN common_name = {SPECIES} THEN n END), 0) AS BIGINT) AS part
       FROM t WHERE observation_date IS NOT NULL GROUP BY 1, 2)
SELECT zone_id, month, total, part,
       CASE WHEN total > 0 THEN CAST(part AS DOUBLE) / total ELSE 0.0 END AS ratio FROM m"""
)

CATEGORY_TOTALS_PER_ZONE = (
    TAGGED_WITH
    + "SELECT zone_id, category, COUNT(*) AS n_rows, CAST(SUM(n) AS BIGINT) AS total_observations FROM t GROUP BY 1, 2"
)

ZONE_SPECIES_RICHNESS = (
    TAGGED_WITH
    + """SELECT zone_id, COUNT(DISTINCT common_name) AS n_names,
       COUNT(DISTINCT CASE WHEN category = 'species' THEN common_name END) AS n_species
FROM t GROUP BY zone_id"""
)

TOP_SPECIES_PER_ZONE = (
    TAGGED_WITH
    + """, tot AS (SELECT zone_id, common_name, CAST(SUM(n) AS BIGINT) AS total FROM t
             WHERE common_name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY total DESC NULLS LAST,
                                   common_name COLLATE "C" ASC) AS rank FROM tot)
SELECT zone_id, CAST(rank AS INTEGER) AS rank, common_name, total FROM r WHERE rank <= 5"""
)

SPECIES_TOTALS_ALL = (
    TAGGED_WITH + "SELECT common_name, CAST(SUM(n) AS BIGINT) AS num_observations FROM t GROUP BY common_name"
)

SPECIES_TOTALS_IN_PERIOD = (
    TAGGED_WITH
    + """SELECT common_name, CAST(SUM(n) AS BIGINT) AS num_observations FROM t
WHERE observation_date BETWEEN DATE '2015-02-21' AND DATE '2015-05-22' GROUP BY common_name"""
)

SPECIES_MONTHLY_TOTALS = (
    TAGGED_WITH
    + """SELECT common_name, CAST(date_trunc('month', observation_date) AS DATE) AS month,
       COUNT(*) AS n_rows, CAST(SUM(n) AS BIGINT) AS total_observations
FROM t WHERE observation_date IS NOT NULL GROUP BY 1, 2"""
)

SPECIES_RANGE_EXTENT = (
    TAGGED_WITH
    + """SELECT common_name, min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y,
       min(observation_date) AS first_date, max(observation_date) AS last_date,
       COUNT(DISTINCT zone_id) AS n_zones, COUNT(*) AS n_rows
FROM t GROUP BY common_name"""
)

SLIDING_7DAY_SPECIES_TOTALS = (
    TAGGED_WITH
    + """, d AS (SELECT DISTINCT common_name, observation_date AS end_date FROM t
           WHERE observation_date IS NOT NULL AND common_name IS NOT NULL)
SELECT d.common_name, d.end_date, CAST(SUM(COALESCE(t.n, 0)) AS BIGINT) AS total_7d, COUNT(*) AS rows_7d
FROM d JOIN t ON t.common_name = d.common_name
 AND t.observation_date BETWEEN d.end_date - INTERVAL 6 DAY AND d.end_date
GROUP BY 1, 2"""
)

SPECIES_RANK_CHANGE = (
    TAGGED_WITH
    + """, p AS (SELECT common_name,
              CASE WHEN observation_date BETWEEN DATE '2015-01-01' AND DATE '2015-12-31' THEN 1
                   WHEN observation_date BETWEEN DATE '2016-01-01' AND DATE '2016-12-31' THEN 2 END AS period,
              COALESCE(n, 0) AS n0 FROM t WHERE common_name IS NOT NULL),
tot AS (SELECT common_name, period, SUM(n0) AS total FROM p WHERE period IS NOT NULL GROUP BY 1, 2),
rk AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY total DESC, common_name COLLATE "C") AS rank FROM tot)
SELECT common_name,
       CAST(max(CASE WHEN period = 1 THEN rank END) AS INTEGER) AS rank_2015,
       CAST(max(CASE WHEN period = 2 THEN rank END) AS INTEGER) AS rank_2016,
       CAST(max(CASE WHEN period = 1 THEN rank END) - max(CASE WHEN period = 2 THEN rank END) AS INTEGER) AS change
FROM rk GROUP BY common_name"""
)

SPECIES_YEARLY_ZONE_CHANGE = (
    TAGGED_WITH
    + """, yz AS (SELECT zone_id, common_name, year(observation_date) AS yr, SUM(COALESCE(n, 0)) AS s
            FROM t WHERE observation_date IS NOT NULL AND common_name IS NOT NULL GROUP BY 1, 2, 3),
ys AS (SELECT 2015 AS year UNION ALL SELECT 2016),
pairs AS (SELECT DISTINCT yz.zone_id, yz.common_name, ys.year FROM yz JOIN ys
          ON yz.yr = ys.year OR yz.yr = ys.year - 1)
SELECT p.zone_id, p.common_name, CAST(p.year AS INTEGER) AS year,
       CAST(COALESCE(a.s, 0) AS BIGINT) AS prev_total, CAST(COALESCE(b.s, 0) AS BIGINT) AS curr_total,
       CAST(COALESCE(b.s, 0) - COALESCE(a.s, 0) AS BIGINT) AS change
FROM pairs p
LEFT JOIN yz a ON a.zone_id = p.zone_id AND a.common_name = p.common_name AND a.yr = p.year - 1
LEFT JOIN yz b ON b.zone_id = p.zone_id AND b.common_name = p.common_name AND b.yr = p.year"""
)

SPECIES_FIRST_ARRIVAL = (
    TAGGED_WITH
    + """, f AS (SELECT common_name, year(observation_date) AS year, min(observation_date) AS first_date,
              COUNT(DISTINCT observation_date) AS n_days
       FROM t WHERE observation_date IS NOT NULL AND common_name IS NOT NULL GROUP BY 1, 2)
SELECT f.common_name, CAST(f.year AS INTEGER) AS year, f.first_date,
       list_sort(list(DISTINCT t.zone_id)) AS first_zones, f.n_days
FROM f JOIN t ON t.common_name = f.common_name AND t.observation_date = f.first_date
GROUP BY f.common_name, f.year, f.first_date, f.n_days"""
)

SPECIES_TOTALS_BY_FAMILY = (
    TAGGED_WITH
    + """SELECT x.family, COUNT(*) AS n_rows, CAST(SUM(t.n) AS BIGINT) AS total_observations,
       COUNT(DISTINCT x.common_name) AS n_taxa
FROM t LEFT JOIN taxonomy x ON t.common_name = x.common_name GROUP BY x.family"""
)

DATASET_EXTENT = (
    TAGGED_WITH
    + """SELECT min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y,
       min(observation_date) AS min_date, max(observation_date) AS max_date, COUNT(*) AS n_rows FROM t"""
)

_IN_RANGE = """observation_date BETWEEN DATE '2015-02-21' AND DATE '2015-05-22'
  AND x BETWEEN -120 AND -118 AND y BETWEEN 34 AND 36"""

RANGE_COUNTS = (
    TAGGED_WITH
    + f"SELECT COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE {_IN_RANGE}) AS matched_rows FROM t"
)

SPACE_TIME_RANGE_REPORT = TAGGED_WITH + f"SELECT x, y, obs_id, observation_date FROM t WHERE {_IN_RANGE}"

RANGE_ZONE_SUMMARY = (
    TAGGED_WITH
    + f"""SELECT zone_id, COUNT(*) AS n_rows, CAST(SUM(n) AS BIGINT) AS total_observations,
       COUNT(DISTINCT common_name) AS n_species FROM t WHERE {_IN_RANGE} GROUP BY zone_id"""
)

CATEGORY_FILTER = (
    TAGGED_WITH
    + """SELECT obs_id, zone_id, common_name, scientific_name, category FROM t
WHERE category IN ('species', 'form', 'issf', 'slash')"""
)

CATEGORY_LABEL_INDEX = (
    TAGGED_WITH
    + """, c AS (SELECT category, COUNT(*) AS n_rows FROM t
           WHERE category IN ('species', 'form', 'issf', 'slash') GROUP BY category)
SELECT category, n_rows, CAST(row_number() OVER (ORDER BY n_rows DESC, category COLLATE "C") - 1 AS DOUBLE) AS label FROM c"""
)

UNMATCHED_SIGHTINGS = (
    TAGGED_WITH
    + """SELECT s.obs_id, s.last_edited, s.x, s.y,
       CASE WHEN s.x IS NULL OR s.y IS NULL OR isnan(s.x) OR isnan(s.y) THEN 'no_coordinates'
            ELSE 'outside_all_zones' END AS reason
FROM s WHERE s.rid NOT IN (SELECT rid FROM sg_hits)"""
)

MULTI_ZONE_SIGHTINGS = (
    TAGGED_WITH
    + """SELECT obs_id, last_edited, any_value(x) AS x, any_value(y) AS y,
       CAST(COUNT(DISTINCT zone_id) AS INTEGER) AS n_zones, list_sort(list(DISTINCT zone_id)) AS zone_ids
FROM t GROUP BY obs_id, last_edited HAVING COUNT(DISTINCT zone_id) >= 2"""
)

ZONES_WITHOUT_SIGHTINGS = (
    TAGGED_WITH
    + """SELECT zone_id, geometry IS NOT NULL AS has_geometry FROM zones
WHERE zone_id NOT IN (SELECT DISTINCT zone_id FROM t)"""
)

# Signed shoelace area of ring R (a SQL expression): half the sum over i of
# x_i * y_(i+1) - x_(i+1) * y_i, positive when the ring runs anticlockwise.
def _ring_area(r: str) -> str:
    return (
        f"(list_sum(list_transform(range(1, len({r}) + 1), lambda i: "
        f"{r}[i].x * {r}[i % len({r}) + 1].y - {r}[i % len({r}) + 1].x * {r}[i].y)) / 2.0)"
    )


ZONE_GEOMETRY_PROFILE = f"""
SELECT zone_id,
  CAST(len(geometry) AS INTEGER) AS n_parts,
  CAST(list_sum(list_transform(geometry, lambda p: len(p) - 1)) AS INTEGER) AS n_holes,
  CAST(len(flatten(flatten(geometry))) AS INTEGER) AS n_vertices,
  list_min(list_transform(flatten(flatten(geometry)), lambda v: v.x)) AS xmin,
  list_min(list_transform(flatten(flatten(geometry)), lambda v: v.y)) AS ymin,
  list_max(list_transform(flatten(flatten(geometry)), lambda v: v.x)) AS xmax,
  list_max(list_transform(flatten(flatten(geometry)), lambda v: v.y)) AS ymax,
  list_sum(list_transform(geometry, lambda p: list_sum(list_transform(range(1, len(p) + 1), lambda k:
      CASE WHEN k = 1 THEN 1.0 ELSE -1.0 END * abs({_ring_area('p[k]')}))))) AS area,
  list_bool_and(list_transform(geometry, lambda p: list_bool_and(list_transform(range(1, len(p) + 1), lambda k:
      len(p[k]) >= 4 AND p[k][1].x = p[k][len(p[k])].x AND p[k][1].y = p[k][len(p[k])].y
      AND CASE WHEN k = 1 THEN {_ring_area('p[k]')} < 0 ELSE {_ring_area('p[k]')} > 0 END)))) AS rings_valid
FROM zones"""

ZONE_SIGHTING_DENSITY = (
    TAGGED_WITH
    + f""", a AS (SELECT zone_id,
              list_sum(list_transform(geometry, lambda p: list_sum(list_transform(range(1, len(p) + 1), lambda k:
                  CASE WHEN k = 1 THEN 1.0 ELSE -1.0 END * abs({_ring_area('p[k]')}))))) AS area
       FROM zones WHERE geometry IS NOT NULL),
c AS (SELECT zone_id, COUNT(*) AS n_rows, CAST(SUM(n) AS BIGINT) AS total_observations FROM t GROUP BY zone_id)
SELECT a.zone_id, a.area, COALESCE(c.n_rows, 0) AS n_rows, c.total_observations,
       c.total_observations / a.area AS density
FROM a LEFT JOIN c ON a.zone_id = c.zone_id"""
)

_NORM = "lower(regexp_replace(trim(nfc_normalize({c}), ' \t\n\r\f\v'), '\\s+', ' ', 'g'))"

TAXONOMY_NAME_MISMATCHES = f"""
WITH p AS (SELECT common_name, scientific_name, COUNT(*) AS n_rows FROM sightings GROUP BY ALL),
u AS (SELECT p.* FROM p WHERE NOT EXISTS (SELECT 1 FROM taxonomy x
      WHERE x.common_name = p.common_name AND x.scientific_name = p.scientific_name)),
tn AS (SELECT common_name AS suggested_name, {_NORM.format(c="common_name")} AS k FROM taxonomy)
SELECT u.common_name, u.scientific_name, u.n_rows, tn.suggested_name
FROM u LEFT JOIN tn ON {_NORM.format(c="u.common_name")} = tn.k"""

GRID_CELL_HEATMAP = f"""
SELECT CAST(floor(x * 16) AS BIGINT) AS cell_x, CAST(floor(y * 16) AS BIGINT) AS cell_y,
       COUNT(*) AS n_rows, CAST(SUM({N}) AS BIGINT) AS total_observations,
       COUNT(DISTINCT common_name) AS n_species
FROM sightings WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
GROUP BY 1, 2"""

QUARANTINE_BAD_SIGHTINGS = f"""
WITH r AS (SELECT obs_id, last_edited, list_sort(list_filter([
    CASE WHEN x IS NULL OR y IS NULL OR NOT isfinite(x) OR NOT isfinite(y) OR (x = 0 AND y = 0) THEN 'bad_coordinates' END,
    CASE WHEN {day_sql('observation_date')} IS NULL THEN 'bad_date' END,
    CASE WHEN observation_count IS NOT NULL AND {N} IS NULL THEN 'bad_count' END,
    CASE WHEN common_name IS NULL OR trim(common_name, ' ') = '' OR scientific_name IS NULL THEN 'missing_name' END,
    CASE WHEN category IS NULL THEN 'missing_category' END], lambda v: v IS NOT NULL)) AS reasons
  FROM sightings)
SELECT obs_id, last_edited, reasons FROM r WHERE len(reasons) > 0"""

LATEST_SIGHTING_REVISIONS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY last_edited DESC) AS rn FROM sightings)
WHERE rn = 1"""

EXACT_DUPLICATE_SIGHTINGS = """
SELECT obs_id, last_edited, COUNT(*) AS copies FROM sightings
GROUP BY ALL HAVING COUNT(*) >= 2"""

LATE_EDIT_LAG_PROFILE = f"""
WITH l AS (SELECT obs_id, CAST(timezone('UTC', last_edited) AS DATE) - {day_sql('observation_date')} AS lag FROM sightings)
SELECT CASE WHEN lag IS NULL THEN 'unknown' WHEN lag < 0 THEN '<0' WHEN lag = 0 THEN '0' WHEN lag = 1 THEN '1'
            WHEN lag <= 7 THEN '2-7' WHEN lag <= 30 THEN '8-30' WHEN lag <= 365 THEN '31-365' ELSE '>365' END AS bucket,
       COUNT(*) AS n_rows, COUNT(DISTINCT obs_id) AS n_records
FROM l GROUP BY 1"""

QUARANTINE_BAD_CHECKLISTS = """
WITH r AS (SELECT checklist_id, list_sort(list_filter([
    CASE WHEN duration_minutes IS NOT NULL AND NOT (duration_minutes BETWEEN 1 AND 1440) THEN 'bad_duration' END,
    CASE WHEN protocol = 'Traveling' AND effort_distance_km IS NULL THEN 'missing_distance' END,
    CASE WHEN effort_distance_km < 0 THEN 'bad_distance' END,
    CASE WHEN number_observers IS NULL OR number_observers < 1 THEN 'bad_party' END,
    CASE WHEN time_started IS NOT NULL AND NOT regexp_full_match(time_started, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN 'bad_time' END], lambda v: v IS NOT NULL)) AS reasons
  FROM checklists)
SELECT checklist_id, reasons FROM r WHERE len(reasons) > 0"""

ORPHAN_SIGHTINGS = f"""
WITH j AS (SELECT s.obs_id, s.last_edited, s.checklist_id, c.checklist_id AS cid,
                  s.x, s.y, c.x AS cx, c.y AS cy, {day_sql('s.observation_date')} AS d, c.observation_date AS cd
           FROM sightings s LEFT JOIN checklists c ON s.checklist_id = c.checklist_id),
r AS (SELECT obs_id, last_edited, checklist_id, list_sort(list_filter([
    CASE WHEN cid IS NULL THEN 'no_checklist' END,
    CASE WHEN cid IS NOT NULL AND NOT COALESCE(x = cx AND y = cy AND NOT isnan(x) AND NOT isnan(y), false) THEN 'location_differs' END,
    CASE WHEN cid IS NOT NULL AND (d IS NULL OR d <> cd) THEN 'date_differs' END], lambda v: v IS NOT NULL)) AS reasons FROM j)
SELECT obs_id, last_edited, checklist_id, reasons FROM r WHERE len(reasons) > 0"""

CHECKLIST_POINTS = "cp AS (SELECT row_number() OVER () AS rid, * FROM checklists)"

CHECKLIST_ZONE_TAGGING = (
    "WITH "
    + CHECKLIST_POINTS
    + ","
    + containment_ctes("cp", "ck")
    + """
SELECT cp.checklist_id, h.zone_id, cp.observation_date FROM cp JOIN ck_hits h ON cp.rid = h.rid"""
)

CHECKLIST_REPORTING_RATE = (
    "WITH "
    + CHECKLIST_POINTS
    + ","
    + containment_ctes("cp", "ck")
    + """,
cz AS (SELECT cp.checklist_id, h.zone_id FROM cp JOIN ck_hits h ON cp.rid = h.rid WHERE cp.all_species_reported),
nz AS (SELECT zone_id, COUNT(*) AS n_checklists FROM cz GROUP BY zone_id),
cn AS (SELECT DISTINCT checklist_id, common_name FROM sightings WHERE common_name IS NOT NULL),
rep AS (SELECT cz.zone_id, cn.common_name, COUNT(*) AS n_reporting FROM cz JOIN cn ON cz.checklist_id = cn.checklist_id
        GROUP BY 1, 2)
SELECT rep.zone_id, rep.common_name, nz.n_checklists, rep.n_reporting,
       CAST(rep.n_reporting AS DOUBLE) / nz.n_checklists AS rate
FROM rep JOIN nz ON rep.zone_id = nz.zone_id"""
)

EFFORT_NORMALISED_RATES = (
    "WITH "
    + CHECKLIST_POINTS
    + ","
    + containment_ctes("cp", "ck")
    + f""",
cz AS (SELECT cp.checklist_id, cp.duration_minutes, h.zone_id FROM cp JOIN ck_hits h ON cp.rid = h.rid
       WHERE cp.duration_minutes BETWEEN 1 AND 1440),
b AS (SELECT checklist_id, SUM(COALESCE({N}, 0)) AS birds FROM sightings GROUP BY checklist_id)
SELECT cz.zone_id, COUNT(*) AS n_checklists, SUM(cz.duration_minutes) / 60.0 AS hours,
       CAST(COALESCE(SUM(b.birds), 0) AS BIGINT) AS birds,
       COALESCE(SUM(b.birds), 0) / (SUM(cz.duration_minutes) / 60.0) AS birds_per_hour
FROM cz LEFT JOIN b ON cz.checklist_id = b.checklist_id GROUP BY cz.zone_id"""
)

ZONE_SPECIES_FREQUENCY_LAYER = (
    "WITH "
    + CHECKLIST_POINTS
    + ","
    + containment_ctes("cp", "ck")
    + f""",
cz AS (SELECT cp.checklist_id, h.zone_id FROM cp JOIN ck_hits h ON cp.rid = h.rid WHERE cp.all_species_reported),
hit AS (SELECT DISTINCT checklist_id FROM sightings WHERE common_name = {SPECIES}),
z AS (SELECT cz.zone_id, COUNT(*) AS n_checklists, COUNT(hit.checklist_id) AS n_reporting
      FROM cz LEFT JOIN hit ON cz.checklist_id = hit.checklist_id GROUP BY cz.zone_id)
SELECT z.zone_id, zones.geometry, z.n_checklists, z.n_reporting,
       CAST(z.n_reporting AS DOUBLE) / z.n_checklists AS frequency
FROM z JOIN zones ON z.zone_id = zones.zone_id"""
)

SPECIES_FREQUENCY_TREND = """
WITH c AS (SELECT checklist_id, CAST(year(observation_date) AS INTEGER) AS year FROM checklists
           WHERE all_species_reported),
y AS (SELECT year, COUNT(*) AS n_checklists FROM c GROUP BY year),
cn AS (SELECT DISTINCT checklist_id, common_name FROM sightings WHERE common_name IS NOT NULL),
r AS (SELECT cn.common_name, c.year, COUNT(*) AS n_reporting FROM cn JOIN c ON cn.checklist_id = c.checklist_id
      GROUP BY 1, 2)
SELECT r.common_name, r.year, y.n_checklists, r.n_reporting,
       CAST(r.n_reporting AS DOUBLE) / y.n_checklists AS frequency
FROM r JOIN y ON r.year = y.year"""

OBSERVER_ACTIVITY_SUMMARY = """
WITH base AS (SELECT observer_id, COUNT(*) AS n_checklists, COUNT(*) FILTER (WHERE all_species_reported) AS n_complete,
                     min(observation_date) AS first_date, max(observation_date) AS last_date,
                     COUNT(DISTINCT locality_id) AS n_localities FROM checklists GROUP BY observer_id),
rec AS (SELECT c.observer_id, COUNT(DISTINCT s.obs_id) AS n_records, COUNT(DISTINCT s.common_name) AS n_names
        FROM sightings s JOIN checklists c ON s.checklist_id = c.checklist_id GROUP BY c.observer_id)
SELECT base.*, COALESCE(rec.n_records, 0) AS n_records, COALESCE(rec.n_names, 0) AS n_names
FROM base LEFT JOIN rec ON base.observer_id = rec.observer_id"""

SPECIES_COOCCURRENCE_PAIRS = """
WITH cn AS (SELECT DISTINCT checklist_id, common_name FROM sightings WHERE common_name IS NOT NULL)
SELECT a.common_name AS name_a, b.common_name AS name_b, COUNT(*) AS n_checklists
FROM cn a JOIN cn b ON a.checklist_id = b.checklist_id AND a.common_name COLLATE "C" < b.common_name COLLATE "C"
GROUP BY 1, 2"""

HOTSPOT_LOCALITIES = """
WITH h AS (SELECT * FROM checklists WHERE locality_type = 'H'),
base AS (SELECT locality_id, COUNT(*) AS n_checklists, COUNT(DISTINCT observer_id) AS n_observers,
                max(observation_date) AS last_date FROM h GROUP BY locality_id),
nm AS (SELECT h.locality_id, COUNT(DISTINCT s.common_name) AS n_names FROM h JOIN sightings s
       ON s.checklist_id = h.checklist_id GROUP BY h.locality_id)
SELECT base.locality_id, n_checklists, n_observers, COALESCE(n_names, 0) AS n_names, last_date
FROM base LEFT JOIN nm ON base.locality_id = nm.locality_id"""

_LATEST = """latest AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY last_edited DESC) AS rn FROM sightings) WHERE rn = 1)"""

SHARED_CHECKLIST_DEDUP = f"""
WITH {_LATEST}
SELECT COALESCE(c.group_id, c.checklist_id) AS outing_id, l.common_name,
       COUNT(DISTINCT l.checklist_id) AS n_checklists, CAST(max({count_sql('l.observation_count')}) AS INTEGER) AS max_count
FROM latest l JOIN checklists c ON l.checklist_id = c.checklist_id GROUP BY 1, 2"""

OBSERVER_LIFE_LISTS = (
    TAGGED_WITH
    + f""", {_LATEST},
life AS (SELECT observer_id, common_name, min({day_sql('observation_date')}) AS first_date,
                COUNT(DISTINCT obs_id) AS n_records FROM latest
         WHERE common_name IS NOT NULL AND {day_sql('observation_date')} IS NOT NULL GROUP BY 1, 2),
lt AS (SELECT t.* FROM t JOIN latest l ON t.obs_id = l.obs_id AND t.last_edited = l.last_edited)
SELECT life.observer_id, life.common_name, life.first_date, life.n_records,
       COALESCE(list_sort(list(DISTINCT lt.zone_id) FILTER (WHERE lt.zone_id IS NOT NULL)), []) AS first_zones
FROM life LEFT JOIN lt ON lt.observer_id = life.observer_id AND lt.common_name = life.common_name
  AND lt.observation_date = life.first_date
GROUP BY 1, 2, 3, 4"""
)

NAME_VARIANT_GROUPS = """
WITH c AS (SELECT common_name, COUNT(*) AS n FROM sightings WHERE common_name IS NOT NULL GROUP BY 1),
k AS (SELECT *, lower(array_to_string(list_filter(regexp_split_to_array(trim(nfc_normalize(common_name)), '\\s+'),
                 lambda w: w <> ''), ' ')) AS norm_name FROM c)
SELECT norm_name, COUNT(*) AS n_variants, SUM(n) AS n_rows, list_sort(list(common_name)) AS variants
FROM k GROUP BY norm_name HAVING COUNT(*) >= 2"""

_NORM = "lower(array_to_string(list_filter(regexp_split_to_array(trim(nfc_normalize(common_name)), '\\s+'), lambda w: w <> ''), ' '))"

SPECIES_PRESENCE_ABSENCE = f"""
WITH {_LATEST}, s AS (SELECT checklist_id, CAST(SUM({count_sql('observation_count')}) AS BIGINT) AS birds
                      FROM latest WHERE common_name = 'Dusky Marsh Tovin' GROUP BY 1)
SELECT checklist_id, group_id, observer_id, x, y, observation_date, time_started, protocol, duration_minutes,
       effort_distance_km, number_observers, checklist_id IN (SELECT checklist_id FROM s) AS detected,
       CASE WHEN checklist_id IN (SELECT checklist_id FROM s)
            THEN (SELECT birds FROM s WHERE s.checklist_id = c.checklist_id) ELSE 0 END AS birds
FROM checklists c WHERE all_species_reported"""

_CHECKLIST_ZONES = (
    "WITH "
    + CHECKLIST_POINTS
    + ","
    + containment_ctes("cp", "ck")
    + """,
cz AS (SELECT c.*, h.zone_id FROM cp JOIN ck_hits h ON cp.rid = h.rid JOIN checklists c ON c.checklist_id = cp.checklist_id)"""
)

OBSERVER_ZONE_COVERAGE = (
    _CHECKLIST_ZONES
    + """
SELECT observer_id, zone_id, MIN(observation_date) AS first_date, MAX(observation_date) AS last_date FROM cz GROUP BY 1, 2"""
)

OBSERVER_TARGET_SPECIES = (
    _CHECKLIST_ZONES
    + f""", {_LATEST},
named AS (SELECT *, {_NORM} AS name FROM latest WHERE common_name IS NOT NULL),
per_zone AS (SELECT zone_id, COUNT(*) AS n FROM cz WHERE all_species_reported GROUP BY 1),
r AS (SELECT zone_id, name, COUNT(DISTINCT cz.checklist_id) AS n_reporting
      FROM cz JOIN named ON cz.checklist_id = named.checklist_id
      WHERE all_species_reported AND named.category = 'species' GROUP BY 1, 2),
f AS (SELECT v.observer_id, v.zone_id, r.name, r.n_reporting,
             row_number() OVER (PARTITION BY v.observer_id, v.zone_id ORDER BY r.n_reporting DESC, r.name) AS rank
      FROM (SELECT DISTINCT observer_id, zone_id FROM cz) v JOIN r ON v.zone_id = r.zone_id
      WHERE NOT EXISTS (SELECT 1 FROM named o WHERE o.observer_id = v.observer_id AND o.name = r.name))
SELECT observer_id, f.zone_id, rank, name, n_reporting, CAST(n_reporting AS DOUBLE) / n AS rate
FROM f JOIN per_zone p ON f.zone_id = p.zone_id WHERE rank <= 10"""
)

ZONE_SHARE_CLUSTERS = f"""
WITH layer AS ({ZONE_SPECIES_SHARE_LAYER}),
v AS (SELECT DISTINCT zone_id, p.x AS x, p.y AS y FROM (SELECT zone_id, unnest(flatten(flatten(geometry))) AS p FROM layer)),
pairs AS (SELECT DISTINCT a.zone_id, b.zone_id AS near FROM v a JOIN v b ON a.x = b.x AND a.y = b.y),
k AS (SELECT pairs.zone_id, COUNT(*) AS k, SUM(ratio) AS t FROM pairs JOIN layer ON near = layer.zone_id GROUP BY 1),
o AS (SELECT COUNT(*) AS n, AVG(ratio) AS m, STDDEV_POP(ratio) AS s FROM layer)
SELECT layer.zone_id, ratio, COALESCE(k, 1) - 1 AS n_neighbours,
       CASE WHEN s > 0 AND COALESCE(k, 1) < n
            THEN (COALESCE(t, ratio) - COALESCE(k, 1) * m) / (s * sqrt((n * COALESCE(k, 1) - COALESCE(k, 1) ** 2) / (n - 1))) END AS z
FROM layer LEFT JOIN k ON layer.zone_id = k.zone_id, o"""

_COMPARED = (
    "approved breeding_code category checklist_id common_name has_media locality observation_count observation_date "
    "observer_id reviewed scientific_name species_comments taxon_order x y"
).split()


def _release(instant: str) -> str:
    return f"""(SELECT * FROM sightings WHERE last_edited < TIMESTAMPTZ '{instant} 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY last_edited DESC) = 1)"""


EXPORT_RELEASE_CHANGES = f"""
SELECT b.obs_id, CASE WHEN a.obs_id IS NULL THEN 'added' ELSE 'changed' END AS change,
       CASE WHEN a.obs_id IS NULL THEN [] ELSE list_filter([
         {", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _COMPARED)}
       ], lambda c: c IS NOT NULL) END AS changed_columns
FROM {_release('2017-01-01')} b LEFT JOIN {_release('2016-01-01')} a ON a.obs_id = b.obs_id
WHERE a.obs_id IS NULL OR a.last_edited <> b.last_edited"""

_SPECIES_RECORDS = f"""
taxon AS (
  SELECT t.taxon_order, min(s.species_code) AS species_code, s.common_name
  FROM taxonomy t JOIN taxonomy s ON s.category = 'species' AND (
    (t.category = 'species' AND t.species_code = s.species_code)
    OR (t.category IN ('issf', 'form', 'domestic', 'intergrade')
        AND s.common_name = regexp_extract(t.common_name, '^(.*) [(]', 1)))
  GROUP BY ALL),
latest AS (
  SELECT DISTINCT obs_id, checklist_id, taxon_order, {count_sql("observation_count")} AS n
  FROM (SELECT *, max(last_edited) OVER (PARTITION BY obs_id) AS newest FROM sightings)
  WHERE last_edited = newest AND approved = 1),
visit AS (
  SELECT *, coalesce(group_id, checklist_id) AS outing_id,
         row_number() OVER (PARTITION BY coalesce(group_id, checklist_id) ORDER BY checklist_id) AS nth
  FROM checklists),
found AS (
  SELECT v.outing_id, t.species_code, t.common_name, v.checklist_id, v.observer_id, sum(l.n) AS n
  FROM latest l JOIN taxon t USING (taxon_order) JOIN visit v USING (checklist_id)
  GROUP BY ALL),
record AS (
  SELECT f.outing_id, f.species_code, f.common_name, list_sort(list(DISTINCT f.observer_id)) AS observers,
         max(f.n)::BIGINT AS birds, v.observation_date, v.x, v.y
  FROM found f JOIN visit v ON v.outing_id = f.outing_id AND v.nth = 1
  GROUP BY f.outing_id, f.species_code, f.common_name, v.observation_date, v.x, v.y)"""

SPECIES_LEVEL_RECORDS = f"WITH {_SPECIES_RECORDS} SELECT * FROM record"

UNSUPPORTED_RECORDS = f"""
WITH {_SPECIES_RECORDS},
dated AS (SELECT *, dayofyear(make_date(2000, month(observation_date), day(observation_date))) AS d FROM record)
SELECT * EXCLUDE (d) FROM dated a
WHERE NOT EXISTS (
  SELECT 1 FROM dated b
  WHERE a.species_code = b.species_code AND a.outing_id <> b.outing_id
    AND NOT list_has_any(a.observers, b.observers)
    AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 0.0625
    AND least(abs(a.d - b.d), 366 - abs(a.d - b.d)) <= 15)"""


def oracle_queries() -> dict[str, str]:
    """Report name -> reference SQL."""
    return {
        "count_normalise": COUNT_NORMALISE,
        "observation_date_parse": OBSERVATION_DATE_PARSE,
        "zone_tagging": ZONE_TAGGING,
        "prepare_observations": ZONE_TAGGING,
        "daily_totals_store": DAILY_TOTALS_STORE,
        "zone_totals": ZONE_TOTALS,
        "zone_species_totals": ZONE_SPECIES_TOTALS,
        "zone_species_share": ZONE_SPECIES_SHARE,
        "zone_species_share_layer": ZONE_SPECIES_SHARE_LAYER,
        "layer_export": ZONE_SPECIES_SHARE_LAYER,
        "all_species_zone_shares": ALL_SPECIES_ZONE_SHARES,
        "zone_monthly_share": ZONE_MONTHLY_SHARE,
        "category_totals_per_zone": CATEGORY_TOTALS_PER_ZONE,
        "zone_species_richness": ZONE_SPECIES_RICHNESS,
        "top_species_per_zone": TOP_SPECIES_PER_ZONE,
        "species_totals_all": SPECIES_TOTALS_ALL,
        "species_totals_in_period": SPECIES_TOTALS_IN_PERIOD,
        "species_monthly_totals": SPECIES_MONTHLY_TOTALS,
        "species_range_extent": SPECIES_RANGE_EXTENT,
        "sliding_7day_species_totals": SLIDING_7DAY_SPECIES_TOTALS,
        "species_rank_change": SPECIES_RANK_CHANGE,
        "species_yearly_zone_change": SPECIES_YEARLY_ZONE_CHANGE,
        "species_first_arrival": SPECIES_FIRST_ARRIVAL,
        "species_totals_by_family": SPECIES_TOTALS_BY_FAMILY,
        "dataset_extent": DATASET_EXTENT,
        "range_counts": RANGE_COUNTS,
        "space_time_range_report": SPACE_TIME_RANGE_REPORT,
        "range_zone_summary": RANGE_ZONE_SUMMARY,
        "category_filter": CATEGORY_FILTER,
        "category_label_index": CATEGORY_LABEL_INDEX,
        "unmatched_sightings": UNMATCHED_SIGHTINGS,
        "multi_zone_sightings": MULTI_ZONE_SIGHTINGS,
        "zones_without_sightings": ZONES_WITHOUT_SIGHTINGS,
        "grid_cell_heatmap": GRID_CELL_HEATMAP,
        "zone_geometry_profile": ZONE_GEOMETRY_PROFILE,
        "zone_sighting_density": ZONE_SIGHTING_DENSITY,
        "taxonomy_name_mismatches": TAXONOMY_NAME_MISMATCHES,
        "quarantine_bad_sightings": QUARANTINE_BAD_SIGHTINGS,
        "latest_sighting_revisions": LATEST_SIGHTING_REVISIONS,
        "exact_duplicate_sightings": EXACT_DUPLICATE_SIGHTINGS,
        "late_edit_lag_profile": LATE_EDIT_LAG_PROFILE,
        "quarantine_bad_checklists": QUARANTINE_BAD_CHECKLISTS,
        "orphan_sightings": ORPHAN_SIGHTINGS,
        "checklist_zone_tagging": CHECKLIST_ZONE_TAGGING,
        "checklist_reporting_rate": CHECKLIST_REPORTING_RATE,
        "effort_normalised_rates": EFFORT_NORMALISED_RATES,
        "zone_species_frequency_layer": ZONE_SPECIES_FREQUENCY_LAYER,
        "species_frequency_trend": SPECIES_FREQUENCY_TREND,
        "observer_activity_summary": OBSERVER_ACTIVITY_SUMMARY,
        "species_cooccurrence_pairs": SPECIES_COOCCURRENCE_PAIRS,
        "hotspot_localities": HOTSPOT_LOCALITIES,
        "shared_checklist_dedup": SHARED_CHECKLIST_DEDUP,
        "observer_life_lists": OBSERVER_LIFE_LISTS,
        "name_variant_groups": NAME_VARIANT_GROUPS,
        "species_presence_absence": SPECIES_PRESENCE_ABSENCE,
        "observer_zone_coverage": OBSERVER_ZONE_COVERAGE,
        "observer_target_species": OBSERVER_TARGET_SPECIES,
        "export_release_changes": EXPORT_RELEASE_CHANGES,
        "zone_share_clusters": ZONE_SHARE_CLUSTERS,
        "species_level_records": SPECIES_LEVEL_RECORDS,
        "unsupported_records": UNSUPPORTED_RECORDS,
    }
