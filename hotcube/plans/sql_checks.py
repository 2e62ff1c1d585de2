"""Independent SQL statements of what the main jobs return, for tests in DuckDB.

Each constant is one SELECT over views named like the feed tables (``trip_records``,
``grid_runs``, ...).  They state the same rules as the Spark jobs in plain SQL: a
literal band self-join for neighbourhoods instead of the scatter-and-group plan, and
the same normal-tail formula (which no SQL engine has built in).  Rounding may differ
from Spark's in the last digit at exact half-way points.
"""

from __future__ import annotations

from hotcube.functions.normal import sql_upper_tail_abs
from hotcube.functions.parse import DECIMAL_PATTERN, TIMESTAMP_PATTERN

WS = "' \t\n\r\f\u000b'"


def _num(col: str) -> str:
    t = f"trim({col}, {WS})"
    return f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_PATTERN[1:-1]}') THEN TRY_CAST({t} AS DOUBLE) END)"


def _ts(col: str) -> str:
    t = f"trim({col}, {WS})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{TIMESTAMP_PATTERN[1:-1]}') "
        f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END)"
    )


def _p(z: str) -> str:
    return f"(2.0e0 * {sql_upper_tail_abs(f'abs({z})')})"


def _point_lines(time_col: str = "tpep_dropoff_datetime", lat_col: str = "dropoff_latitude",
                 lon_col: str = "dropoff_longitude", source: str = "trip_records") -> str:
    return f"""
SELECT trip_id, file_id, ingested_at, {time_col} AS raw_time,
       {_ts(time_col)} AS ts,
       {_num(lat_col)} AS lat,
       {_num(lon_col)} AS lon
FROM {source}
"""


# Drop-off points parsed from every line (repeats kept).
POINT_LINES = _point_lines()
DEDUP_LINES = "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id) AS k FROM trip_records) r WHERE k = 1)"

ORIGIN_MS = 1420070400000


def _cube(lat_lo: str = "40.477399e0", null_south: bool = False, points: str = POINT_LINES) -> str:
    y = "CAST(floor(abs(40.477399e0 - lat) / 0.001e0) AS BIGINT)"
    if null_south:
        y = f"CASE WHEN lat >= 40.477399e0 THEN {y} END"
    return f"""
SELECT CAST(floor(abs(-74.25909e0 - lon) / 0.001e0) AS BIGINT) AS x,
       {y} AS y,
       CAST((epoch_ms(ts) - {ORIGIN_MS}) // 7200000 AS BIGINT) AS t,
       count(*) AS n
FROM ({points}) p
WHERE ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  AND lat BETWEEN {lat_lo} AND 40.917577e0 AND lon BETWEEN -74.25909e0 AND -73.70009e0
GROUP BY ALL
"""


def _scored(cube: str, variance: str = "var_samp(n)") -> str:
    return f"""
WITH cube AS ({cube}),
m AS (SELECT count(*) AS nc, avg(n) AS mean, {variance} AS var FROM cube),
nb AS (
  SELECT a.x, a.y, a.t, a.n, count(*) AS w_len, CAST(sum(b.n) AS BIGINT) AS w_sum,
         CAST(sum(b.n * b.n) AS BIGINT) AS w_sum_sq
  FROM cube a JOIN cube b
    ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1
   AND b.t BETWEEN a.t - 1 AND a.t + 1
  GROUP BY a.x, a.y, a.t, a.n
),
z AS (
  SELECT nb.*, CASE WHEN m.nc >= 2 AND m.var > 0 AND nb.w_len <> m.nc
    THEN (nb.w_sum - m.mean * nb.w_len) / sqrt(nb.w_len * (m.nc - nb.w_len) * m.var / (m.nc - 1.0e0))
    END AS z
  FROM nb, m
)
SELECT x, y, t, n, w_len, w_sum, w_sum_sq, z, {_p('z')} AS p FROM z
"""


def _result(scored: str, where: str = "pvalue > 0 AND pvalue <= 0.05e0") -> str:
    return f"""
SELECT * FROM (
  SELECT x AS cell_x, y AS cell_y, t AS time_step,
         round(z, 4) + 0e0 AS zscore, round(p, 4) + 0e0 AS pvalue
  FROM ({scored}) s WHERE z IS NOT NULL
) r WHERE {where}
ORDER BY zscore DESC, cell_x, cell_y, time_step
"""


SPACE_TIME_CUBE_SQL = _cube()
GI_STAR_SQL = _scored(_cube())
HOTSPOTS_SQL = _result(GI_STAR_SQL)
HOTSPOTS_KEEP_STRONGEST_SQL = _result(GI_STAR_SQL, "pvalue <= 0.05e0")
HOTSPOTS_LEGACY_BOX_SQL = _result(_scored(_cube("40.0e0", null_south=True)).replace(
    "FROM cube a JOIN cube b", "FROM (SELECT * FROM cube WHERE y IS NOT NULL) a JOIN cube b"))
HOTSPOTS_POPULATION_VARIANCE_SQL = _result(
    _scored(_cube(), "sum(n * n) / count(*) - avg(n) * avg(n)")
)


# One row per trip: the parsed drop-off point.
TRIP_POINTS_SQL = f"""
SELECT trip_id, file_id, ts AS dropoff_time, lat, lon FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY file_id) AS k FROM ({POINT_LINES}) p
) d WHERE k = 1
"""

BOX = "lat BETWEEN 40.477399e0 AND 40.917577e0 AND lon BETWEEN -74.25909e0 AND -73.70009e0"

BBOX_FILTER_SQL = f"""
SELECT trip_id, lat, lon FROM ({TRIP_POINTS_SQL}) p
WHERE lat IS NOT NULL AND lon IS NOT NULL AND {BOX}
"""

POINT_TO_CELL_SQL = f"""
SELECT trip_id,
  CASE WHEN lat IS NOT NULL AND lon IS NOT NULL AND {BOX}
       THEN CAST(floor(abs(40.477399e0 - lat) / 0.001e0) AS BIGINT) END AS y,
  CASE WHEN lat IS NOT NULL AND lon IS NOT NULL AND {BOX}
       THEN CAST(floor(abs(-74.25909e0 - lon) / 0.001e0) AS BIGINT) END AS x
FROM ({TRIP_POINTS_SQL}) p
"""

AXIS_CELLS_SQL = f"""
SELECT trip_id,
  CASE WHEN lat BETWEEN 40.477399e0 AND 40.917577e0
       THEN CAST(floor(abs(40.477399e0 - lat) / 0.001e0) AS BIGINT) END AS y,
  CASE WHEN lon BETWEEN -74.25909e0 AND -73.70009e0
       THEN CAST(floor(abs(-74.25909e0 - lon) / 0.001e0) AS BIGINT) END AS x
FROM ({TRIP_POINTS_SQL}) p
"""

TRIP_TIME_SLICES_SQL = f"""
SELECT trip_id, dropoff_time, t,
       make_timestamp(({ORIGIN_MS} + t * 7200000) * 1000) AS slice_start
FROM (
  SELECT trip_id, dropoff_time,
         CAST((epoch_ms(dropoff_time) - {ORIGIN_MS}) // 7200000 AS BIGINT) AS t
  FROM ({TRIP_POINTS_SQL}) p WHERE dropoff_time IS NOT NULL
) s
"""

_VALIDATED = f"""
SELECT d.trip_id, d.file_id, d.ingested_at, d.dropoff_time, d.lat, d.lon,
       r.tpep_dropoff_datetime AS raw_time, r.dropoff_latitude AS raw_lat, r.dropoff_longitude AS raw_lon,
       CASE WHEN d.dropoff_time IS NULL THEN 'bad_time'
            WHEN d.lat IS NULL OR d.lon IS NULL THEN 'bad_coordinates'
            WHEN NOT ({BOX.replace("lat", "d.lat").replace("lon", "d.lon")}) THEN 'outside_box' END AS reason
FROM (
  SELECT trip_id, file_id, ingested_at, ts AS dropoff_time, lat, lon,
         row_number() OVER (PARTITION BY trip_id ORDER BY file_id) AS k
  FROM ({POINT_LINES}) p
) d
JOIN (SELECT DISTINCT trip_id, tpep_dropoff_datetime, dropoff_latitude, dropoff_longitude FROM trip_records) r
  ON r.trip_id = d.trip_id
WHERE d.k = 1
"""

TRIP_POINTS_LOAD_SQL = f"""
SELECT trip_id, file_id, ingested_at, dropoff_time, lat, lon FROM ({_VALIDATED}) v WHERE reason IS NULL
"""

TRIP_QUARANTINE_SQL = f"""
SELECT trip_id, file_id, reason, raw_time, raw_lat, raw_lon FROM ({_VALIDATED}) v WHERE reason IS NOT NULL
"""

FILE_RECONCILIATION_SQL = """
SELECT f.file_id, f.file_name, f.declared_rows, coalesce(a.n, 0) AS actual_lines,
       coalesce(a.n, 0) - f.declared_rows AS difference,
       CASE WHEN f.declared_rows IS NULL THEN 'undeclared'
            WHEN coalesce(a.n, 0) = f.declared_rows THEN 'match'
            WHEN coalesce(a.n, 0) < f.declared_rows THEN 'short' ELSE 'over' END AS status,
       suffix(f.file_name, '.csv') AS is_trip_file
FROM trip_files f LEFT JOIN (SELECT file_id, count(*) AS n FROM trip_records GROUP BY file_id) a USING (file_id)
"""

TRIP_QUALITY_BY_FILE_SQL = f"""
SELECT f.file_id, f.file_name, coalesce(l.lines, 0) AS lines, coalesce(v.trips, 0) AS distinct_trips,
       coalesce(l.lines, 0) - coalesce(v.trips, 0) AS repeated_lines,
       coalesce(v.bad_time, 0) AS bad_time, coalesce(v.bad_coordinates, 0) AS bad_coordinates,
       coalesce(v.outside_box, 0) AS outside_box, coalesce(v.usable, 0) AS usable
FROM trip_files f
LEFT JOIN (SELECT file_id, count(*) AS lines FROM trip_records GROUP BY file_id) l USING (file_id)
LEFT JOIN (
  SELECT file_id, count(*) AS trips,
         count(*) FILTER (WHERE reason = 'bad_time') AS bad_time,
         count(*) FILTER (WHERE reason = 'bad_coordinates') AS bad_coordinates,
         count(*) FILTER (WHERE reason = 'outside_box') AS outside_box,
         count(*) FILTER (WHERE reason IS NULL) AS usable
  FROM ({_VALIDATED}) x GROUP BY file_id
) v USING (file_id)
"""

CUBE_SAMPLE_MOMENTS_SQL = f"""
SELECT count(*) AS n_cells, avg(n) AS mean, var_samp(n) AS variance FROM ({SPACE_TIME_CUBE_SQL}) c
"""

CUBE_POPULATION_MOMENTS_SQL = f"""
SELECT count(*) AS n_cells, CAST(coalesce(sum(n), 0) AS BIGINT) AS total,
       CASE WHEN count(*) > 0 THEN sum(n) / count(*) END AS mean,
       CAST(coalesce(sum(n * n), 0) AS BIGINT) AS sum_sq,
       CASE WHEN count(*) > 0 THEN sum(n * n) / count(*) - (sum(n) / count(*)) * (sum(n) / count(*)) END AS variance
FROM ({SPACE_TIME_CUBE_SQL}) c
"""

NEIGHBOUR_JOIN_SQL = f"""
WITH cube AS ({SPACE_TIME_CUBE_SQL})
SELECT a.x, a.y, a.t, a.n, b.x AS nb_x, b.y AS nb_y, b.t AS nb_t, b.n AS nb_n
FROM cube a JOIN cube b
  ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1 AND b.t BETWEEN a.t - 1 AND a.t + 1
"""

NEIGHBOURHOOD_BOUNDS_SQL = f"""
SELECT x, y, t, x_lo, x_hi, y_lo, y_hi, t_lo, t_hi,
       (x_hi - x_lo + 1) * (y_hi - y_lo + 1) * (t_hi - t_lo + 1) AS w_len
FROM (
  SELECT x, y, t, greatest(x - 1, 0) AS x_lo, least(x + 1, 558) AS x_hi,
         greatest(y - 1, 0) AS y_lo, least(y + 1, 440) AS y_hi,
         greatest(t - 1, 0) AS t_lo, least(t + 1, 4379) AS t_hi
  FROM ({SPACE_TIME_CUBE_SQL}) c WHERE t BETWEEN 0 AND 4379
) b
"""

SCORED_CELLS_SQL = f"""
SELECT x AS cell_x, y AS cell_y, t AS time_step,
       round(z, 4) + 0e0 AS zscore, round(p, 4) + 0e0 AS pvalue, n
FROM ({GI_STAR_SQL}) s
"""

COLD_SPOTS_SQL = f"""
SELECT * FROM ({HOTSPOTS_SQL}) h WHERE zscore < 0 ORDER BY zscore, cell_x, cell_y, time_step
"""

TOP_HOTSPOTS_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY zscore DESC, cell_x, cell_y, time_step) AS INTEGER) AS rank
FROM ({HOTSPOTS_SQL}) h
ORDER BY zscore DESC, cell_x, cell_y, time_step LIMIT 50
"""

CELL_EXPORT_SQL = f"""
SELECT x AS cell_x, y AS cell_y, t AS time_step, 0.0e0 AS zscore, 0.0e0 AS pvalue FROM ({SPACE_TIME_CUBE_SQL}) c
"""

PICKUP_HOTSPOTS_SQL = _result(_scored(_cube(points=_point_lines(
    "tpep_pickup_datetime", "pickup_latitude", "pickup_longitude"))))
HOTSPOTS_DEDUP_SQL = _result(_scored(_cube(points=_point_lines(source=DEDUP_LINES))))

TRIP_LINES_DEDUP_SQL = f"SELECT * EXCLUDE (k) FROM {DEDUP_LINES} d"

NORMAL_TAILS_SQL = f"""
SELECT x, y, t, z,
       CASE WHEN z < 0 THEN {sql_upper_tail_abs('abs(z)')} ELSE 1.0e0 - {sql_upper_tail_abs('abs(z)')} END AS p_below,
       CASE WHEN z < 0 THEN 1.0e0 - {sql_upper_tail_abs('abs(z)')} ELSE {sql_upper_tail_abs('abs(z)')} END AS p_above
FROM ({GI_STAR_SQL}) s
"""

HOTSPOTS_WITH_PLACES_SQL = f"""
SELECT cell_x, cell_y, time_step, zscore, pvalue,
       40.477399e0 + cell_y * 0.001e0 + 0.001e0 / 2.0e0 AS center_lat,
       -74.25909e0 + cell_x * 0.001e0 + 0.001e0 / 2.0e0 AS center_lon,
       40.477399e0 + cell_y * 0.001e0 AS south_lat,
       -74.25909e0 + cell_x * 0.001e0 AS west_lon,
       make_timestamp(({ORIGIN_MS} + time_step * 7200000) * 1000) AS slice_start,
       make_timestamp(({ORIGIN_MS} + (time_step + 1) * 7200000) * 1000) AS slice_end
FROM ({HOTSPOTS_SQL}) h
ORDER BY zscore DESC, cell_x, cell_y, time_step
"""

SLICE_ACTIVITY_SQL = f"""
WITH cube AS ({SPACE_TIME_CUBE_SQL}), h AS ({HOTSPOTS_SQL})
SELECT c.t, make_timestamp(({ORIGIN_MS} + c.t * 7200000) * 1000) AS slice_start,
       CAST(c.lines AS BIGINT) AS lines, c.cells,
       coalesce(s.hot, 0) AS hot_cells, coalesce(s.cold, 0) AS cold_cells, c.busiest_n
FROM (SELECT t, sum(n) AS lines, count(*) AS cells, max(n) AS busiest_n FROM cube GROUP BY t) c
LEFT JOIN (SELECT time_step AS t, count(*) FILTER (WHERE zscore > 0) AS hot,
                  count(*) FILTER (WHERE zscore < 0) AS cold FROM h GROUP BY time_step) s USING (t)
"""

HOTSPOT_PERSISTENCE_SQL = f"""
WITH cube AS ({SPACE_TIME_CUBE_SQL}), h AS ({HOTSPOTS_SQL}),
hot AS (SELECT cell_x AS x, cell_y AS y, time_step,
               time_step - row_number() OVER (PARTITION BY cell_x, cell_y ORDER BY time_step) AS island
        FROM h WHERE zscore > 0),
runs AS (SELECT x, y, max(k) AS longest FROM (SELECT x, y, island, count(*) AS k FROM hot GROUP BY ALL) r GROUP BY x, y)
SELECT o.x, o.y, o.occupied_steps,
       coalesce(s.hot_steps, 0) AS hot_steps, coalesce(s.cold_steps, 0) AS cold_steps,
       s.first_hot_step, s.last_hot_step, coalesce(r.longest, 0) AS longest_hot_run
FROM (SELECT x, y, count(*) AS occupied_steps FROM cube GROUP BY x, y) o
LEFT JOIN (SELECT cell_x AS x, cell_y AS y,
                  count(*) FILTER (WHERE zscore > 0) AS hot_steps, count(*) FILTER (WHERE zscore < 0) AS cold_steps,
                  min(time_step) FILTER (WHERE zscore > 0) AS first_hot_step,
                  max(time_step) FILTER (WHERE zscore > 0) AS last_hot_step
           FROM h GROUP BY cell_x, cell_y) s USING (x, y)
LEFT JOIN runs r USING (x, y)
"""

STAND_MOMENTS_SQL = """
SELECT count(*) AS n, avg(wait_anomaly) AS mean, sum(wait_anomaly * wait_anomaly) AS sum_sq,
       sum(wait_anomaly * wait_anomaly) / count(*) - avg(wait_anomaly) * avg(wait_anomaly) AS variance
FROM taxi_stands WHERE wait_anomaly IS NOT NULL
"""

GI_STAR_SITES_SQL = """
WITH sites AS (SELECT stand_id AS id, wait_anomaly AS v FROM taxi_stands WHERE wait_anomaly IS NOT NULL),
m AS (SELECT count(*) AS nc, avg(v) AS mean, sum(v * v) / count(*) - avg(v) * avg(v) AS var FROM sites),
links AS (SELECT DISTINCT band, stand_id, neighbour_id FROM stand_links WHERE stand_id IN (SELECT id FROM sites)),
w AS (SELECT l.band, l.stand_id, count(s.v) AS w_len, sum(s.v) AS w_sum
      FROM links l LEFT JOIN sites s ON s.id = l.neighbour_id GROUP BY l.band, l.stand_id)
SELECT w.band, w.stand_id, w.w_len, w.w_sum,
       CASE WHEN m.nc >= 2 AND m.var > 0 AND w.w_len > 0 AND w.w_len <> m.nc
            THEN (coalesce(w.w_sum, 0) - m.mean * w.w_len) / sqrt(w.w_len * (m.nc - w.w_len) * m.var / (m.nc - 1.0e0))
       END AS z
FROM w, m
"""

STAND_HOTSPOTS_SQL = f"""
SELECT * FROM (
  SELECT g.band, g.stand_id, t.stand_name, round(g.z, 4) + 0e0 AS zscore, round({_p('g.z')}, 4) + 0e0 AS pvalue
  FROM ({GI_STAR_SITES_SQL}) g JOIN taxi_stands t USING (stand_id) WHERE g.z IS NOT NULL
) s WHERE pvalue > 0 AND pvalue <= 0.05e0
ORDER BY band, zscore DESC, stand_id
"""

STAND_LINK_AUDIT_SQL = """
WITH known AS (SELECT stand_id FROM taxi_stands),
pairs AS (SELECT DISTINCT stand_id, band, neighbour_id FROM stand_links)
SELECT c.stand_id, c.band, c.links, c.distinct_neighbours, c.links - c.distinct_neighbours AS repeated_links,
       c.has_self, coalesce(d.dangling, 0) AS dangling, coalesce(o.one_way, 0) AS one_way,
       c.stand_id IN (SELECT stand_id FROM known) AS known_stand
FROM (SELECT stand_id, band, count(*) AS links, count(DISTINCT neighbour_id) AS distinct_neighbours,
             bool_or(neighbour_id = stand_id) AS has_self FROM stand_links GROUP BY stand_id, band) c
LEFT JOIN (SELECT stand_id, band, count(*) AS dangling FROM pairs
           WHERE neighbour_id NOT IN (SELECT stand_id FROM known) GROUP BY ALL) d USING (stand_id, band)
LEFT JOIN (SELECT p.stand_id, p.band, count(*) AS one_way FROM pairs p
           WHERE p.neighbour_id <> p.stand_id AND p.neighbour_id IN (SELECT stand_id FROM known)
             AND NOT EXISTS (SELECT 1 FROM pairs b WHERE b.stand_id = p.neighbour_id AND b.band = p.band
                             AND b.neighbour_id = p.stand_id)
           GROUP BY ALL) o USING (stand_id, band)
"""

_RUN_TIMES = f"""
SELECT *, {_ts('time_origin')} AS o_ts, {_ts('time_end')} AS e_ts FROM grid_runs
"""

RUN_VALIDATION_SQL = f"""
SELECT run_id, label, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN CAST(floor(abs(lat_min - lat_max) / cell_size_deg) AS BIGINT) + 1 END AS n_y,
       CASE WHEN reason IS NULL THEN CAST(floor(abs(lon_min - lon_max) / cell_size_deg) AS BIGINT) + 1 END AS n_x,
       CASE WHEN reason IS NULL THEN CAST((epoch_ms(e_ts) - epoch_ms(o_ts)) // step_ms AS BIGINT) + 1 END AS n_t,
       CASE WHEN reason IS NULL THEN (CAST(floor(abs(lat_min - lat_max) / cell_size_deg) AS BIGINT) + 1)
            * (CAST(floor(abs(lon_min - lon_max) / cell_size_deg) AS BIGINT) + 1)
            * (CAST((epoch_ms(e_ts) - epoch_ms(o_ts)) // step_ms AS BIGINT) + 1) END AS domain_cells
FROM (
  SELECT *, CASE WHEN cell_size_deg IS NULL OR cell_size_deg <= 0 THEN 'cell_size'
                 WHEN step_ms IS NULL OR step_ms <= 0 THEN 'step'
                 WHEN lat_min IS NULL OR lat_max IS NULL OR lon_min IS NULL OR lon_max IS NULL
                      OR lat_min >= lat_max OR lon_min >= lon_max THEN 'box'
                 WHEN o_ts IS NULL OR e_ts IS NULL OR e_ts < o_ts THEN 'time' END AS reason
  FROM ({_RUN_TIMES}) r
) v
"""

TIME_AXIS_SQL = f"""
SELECT v.run_id, s.t,
       make_timestamp((epoch_ms(r.o_ts) + s.t * r.step_ms) * 1000) AS slice_start,
       make_timestamp((epoch_ms(r.o_ts) + (s.t + 1) * r.step_ms) * 1000) AS slice_end
FROM ({RUN_VALIDATION_SQL}) v JOIN ({_RUN_TIMES}) r USING (run_id),
     LATERAL (SELECT CAST(range AS BIGINT) AS t FROM range(v.n_t)) s
WHERE v.valid
"""

HOTSPOTS_PER_RUN_SQL = f"""
WITH runs AS (SELECT r.*, epoch_ms(r.o_ts) AS origin_ms FROM ({_RUN_TIMES}) r
              JOIN ({RUN_VALIDATION_SQL}) v USING (run_id) WHERE v.valid),
pts AS ({POINT_LINES}),
cube AS (
  SELECT r.run_id, CAST(floor(abs(r.lon_min - p.lon) / r.cell_size_deg) AS BIGINT) AS x,
         CAST(floor(abs(r.lat_min - p.lat) / r.cell_size_deg) AS BIGINT) AS y,
         CAST((epoch_ms(p.ts) - r.origin_ms) // r.step_ms AS BIGINT) AS t, count(*) AS n
  FROM pts p JOIN runs r ON p.lat BETWEEN r.lat_min AND r.lat_max AND p.lon BETWEEN r.lon_min AND r.lon_max
  WHERE p.ts IS NOT NULL
  GROUP BY ALL
),
m AS (SELECT run_id, count(*) AS nc, avg(n) AS mean, var_samp(n) AS var FROM cube GROUP BY run_id),
nb AS (
  SELECT a.run_id, a.x, a.y, a.t, count(*) AS w_len, sum(b.n) AS w_sum
  FROM cube a JOIN cube b ON b.run_id = a.run_id
    AND b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1 AND b.t BETWEEN a.t - 1 AND a.t + 1
  GROUP BY ALL
),
z AS (
  SELECT nb.*, CASE WHEN m.nc >= 2 AND m.var > 0 AND nb.w_len <> m.nc
    THEN (nb.w_sum - m.mean * nb.w_len) / sqrt(nb.w_len * (m.nc - nb.w_len) * m.var / (m.nc - 1.0e0)) END AS z
  FROM nb JOIN m USING (run_id)
)
SELECT * FROM (
  SELECT z.run_id, x AS cell_x, y AS cell_y, t AS time_step,
         round(z, 4) + 0e0 AS zscore, round({_p('z')}, 4) + 0e0 AS pvalue, r.alpha
  FROM z JOIN runs r USING (run_id) WHERE z IS NOT NULL
) s WHERE pvalue > 0 AND pvalue <= alpha
"""
HOTSPOTS_PER_RUN_SQL = f"SELECT run_id, cell_x, cell_y, time_step, zscore, pvalue FROM ({HOTSPOTS_PER_RUN_SQL}) q"

MONTHLY_HOTSPOTS_SQL = f"""
WITH pts AS (SELECT *, substr(trim(raw_time, {WS}), 1, 7) AS month FROM ({POINT_LINES}) p),
cube AS (
  SELECT month, CAST(floor(abs(-74.25909e0 - lon) / 0.001e0) AS BIGINT) AS x,
         CAST(floor(abs(40.477399e0 - lat) / 0.001e0) AS BIGINT) AS y,
         CAST((epoch_ms(ts) - {ORIGIN_MS}) // 7200000 AS BIGINT) AS t, count(*) AS n
  FROM pts WHERE ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND {BOX} AND month LIKE '2015-%'
  GROUP BY ALL
),
m AS (SELECT month, count(*) AS nc, avg(n) AS mean, var_samp(n) AS var FROM cube GROUP BY month),
nb AS (
  SELECT a.month, a.x, a.y, a.t, count(*) AS w_len, sum(b.n) AS w_sum
  FROM cube a JOIN cube b ON b.month = a.month
    AND b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1 AND b.t BETWEEN a.t - 1 AND a.t + 1
  GROUP BY ALL
),
z AS (
  SELECT nb.*, CASE WHEN m.nc >= 2 AND m.var > 0 AND nb.w_len <> m.nc
    THEN (nb.w_sum - m.mean * nb.w_len) / sqrt(nb.w_len * (m.nc - nb.w_len) * m.var / (m.nc - 1.0e0)) END AS z
  FROM nb JOIN m USING (month)
)
SELECT * FROM (
  SELECT month, x AS cell_x, y AS cell_y, t AS time_step,
         round(z, 4) + 0e0 AS zscore, round({_p('z')}, 4) + 0e0 AS pvalue
  FROM z WHERE z IS NOT NULL
) s WHERE pvalue > 0 AND pvalue <= 0.05e0
ORDER BY month, zscore DESC, cell_x, cell_y, time_step
"""

CUBE_LATE_CUTOFF_SQL = f"""
SELECT CAST(floor(abs(-74.25909e0 - lon) / 0.001e0) AS BIGINT) AS x,
       CAST(floor(abs(40.477399e0 - lat) / 0.001e0) AS BIGINT) AS y,
       CAST((epoch_ms(ts) - {ORIGIN_MS}) // 7200000 AS BIGINT) AS t,
       count(*) FILTER (WHERE NOT (epoch_us(ingested_at) - epoch_us(ts) > 172800000000)) AS n_on_time,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(ts) > 172800000000) AS n_late
FROM ({POINT_LINES}) p
WHERE ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND {BOX}
GROUP BY ALL
"""

TRIP_HOTSPOT_TAGS_SQL = f"""
SELECT l.trip_id, c.x, c.y, c.t, g.z, g.p,
       coalesce(g.z IS NOT NULL AND round(g.p, 4) > 0 AND round(g.p, 4) <= 0.05e0, false) AS significant,
       coalesce(g.z IS NOT NULL AND round(g.p, 4) > 0 AND round(g.p, 4) <= 0.05e0 AND g.z > 0, false) AS hot
FROM ({TRIP_POINTS_LOAD_SQL}) l,
     LATERAL (SELECT CAST(floor(abs(-74.25909e0 - l.lon) / 0.001e0) AS BIGINT) AS x,
                     CAST(floor(abs(40.477399e0 - l.lat) / 0.001e0) AS BIGINT) AS y,
                     CAST((epoch_ms(l.dropoff_time) - {ORIGIN_MS}) // 7200000 AS BIGINT) AS t) c
LEFT JOIN ({GI_STAR_SQL}) g ON g.x = c.x AND g.y = c.y AND g.t = c.t
"""

STAND_HOTSPOT_EXPOSURE_SQL = f"""
WITH h AS ({HOTSPOTS_SQL}),
s AS (SELECT stand_id,
        CASE WHEN lat BETWEEN 40.477399e0 AND 40.917577e0 AND lon BETWEEN -74.25909e0 AND -73.70009e0
             THEN CAST(floor(abs(-74.25909e0 - lon) / 0.001e0) AS BIGINT) END AS x,
        CASE WHEN lat BETWEEN 40.477399e0 AND 40.917577e0 AND lon BETWEEN -74.25909e0 AND -73.70009e0
             THEN CAST(floor(abs(40.477399e0 - lat) / 0.001e0) AS BIGINT) END AS y
      FROM taxi_stands)
SELECT s.stand_id, s.x, s.y,
       count(h.zscore) FILTER (WHERE h.zscore > 0) AS hot_slices,
       count(h.zscore) FILTER (WHERE h.zscore < 0) AS cold_slices
FROM s LEFT JOIN h ON h.cell_x = s.x AND h.cell_y = s.y
GROUP BY s.stand_id, s.x, s.y
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH d AS (SELECT * FROM ({_point_lines(source=DEDUP_LINES)}) p WHERE ts IS NOT NULL),
t AS (SELECT substr(trim(raw_time, {WS}), 1, 7) AS month, epoch_us(ingested_at) - epoch_us(ts) AS us FROM d),
s AS (SELECT month, CAST((us - (((us % 1000000) + 1000000) % 1000000)) // 1000000 AS BIGINT) AS lateness_s FROM t),
r AS (SELECT month, lateness_s, row_number() OVER (PARTITION BY month ORDER BY lateness_s) AS rn,
             count(*) OVER (PARTITION BY month) AS n FROM s)
SELECT month, count(*) AS trips, count(*) FILTER (WHERE lateness_s > 86400) AS late_1d,
       count(*) FILTER (WHERE lateness_s > 864000) AS late_10d, max(lateness_s) AS max_lateness_s,
       min(lateness_s) FILTER (WHERE rn * 100 >= n * 99) AS p99_lateness_s
FROM r GROUP BY month
"""

CUBE_UPSERT_BY_FILE_SQL = f"""
WITH files AS (SELECT file_id, row_number() OVER (ORDER BY delivered_at, file_id) AS position FROM trip_files),
pts AS (SELECT p.*, f.position FROM ({POINT_LINES}) p JOIN files f USING (file_id))
SELECT CAST(floor(abs(-74.25909e0 - lon) / 0.001e0) AS BIGINT) AS x,
       CAST(floor(abs(40.477399e0 - lat) / 0.001e0) AS BIGINT) AS y,
       CAST((epoch_ms(ts) - {ORIGIN_MS}) // 7200000 AS BIGINT) AS t,
       count(*) AS n, arg_max(file_id, position) AS last_file_id
FROM pts WHERE ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND {BOX}
GROUP BY ALL
"""

_VALID_RUNS = f"""
SELECT r.*, v.n_y, v.n_x, v.n_t, epoch_ms(r.o_ts) AS origin_ms
FROM ({_RUN_TIMES}) r JOIN ({RUN_VALIDATION_SQL}) v USING (run_id) WHERE v.valid
"""

GRID_CELLS_SQL = f"""
SELECT r.run_id, CAST(y.range AS BIGINT) AS y, CAST(x.range AS BIGINT) AS x,
       r.lat_min + y.range * r.cell_size_deg + r.cell_size_deg / 2.0e0 AS center_lat,
       r.lon_min + x.range * r.cell_size_deg + r.cell_size_deg / 2.0e0 AS center_lon
FROM ({_VALID_RUNS}) r, LATERAL range(r.n_y) y, LATERAL range(r.n_x) x
"""

CELL_GROUND_SIZE_SQL = f"""
SELECT run_id, y, center_lat, 111300.0e0 * cos(radians(center_lat)) * cell_size_deg AS width_m,
       111300.0e0 * cos(radians(center_lat)) * cell_size_deg / 111300.0e0 AS square_height_deg
FROM (
  SELECT r.run_id, CAST(y.range AS BIGINT) AS y, r.cell_size_deg,
         r.lat_min + y.range * r.cell_size_deg + r.cell_size_deg / 2.0e0 AS center_lat
  FROM ({_VALID_RUNS}) r, LATERAL range(r.n_y) y
) g
"""


def _run_cube(run_id: int) -> str:
    return f"""
SELECT CAST(floor(abs(r.lon_min - p.lon) / r.cell_size_deg) AS BIGINT) AS x,
       CAST(floor(abs(r.lat_min - p.lat) / r.cell_size_deg) AS BIGINT) AS y,
       CAST((epoch_ms(p.ts) - r.origin_ms) // r.step_ms AS BIGINT) AS t, count(*) AS n
FROM ({POINT_LINES}) p JOIN ({_VALID_RUNS}) r
  ON r.run_id = {run_id} AND p.lat BETWEEN r.lat_min AND r.lat_max AND p.lon BETWEEN r.lon_min AND r.lon_max
WHERE p.ts IS NOT NULL
GROUP BY ALL
"""


GI_STAR_DENSE_SQL = f"""
WITH r AS (SELECT * FROM ({_VALID_RUNS}) v WHERE run_id = 106),
dom AS (SELECT CAST(x.range AS BIGINT) AS x, CAST(y.range AS BIGINT) AS y, CAST(t.range AS BIGINT) AS t
        FROM r, LATERAL range(r.n_x) x, LATERAL range(r.n_y) y, LATERAL range(r.n_t) t),
c AS ({_run_cube(106)}),
cells AS (SELECT d.x, d.y, d.t, coalesce(c.n, 0) AS n FROM dom d LEFT JOIN c USING (x, y, t)),
m AS (SELECT count(*) AS nc, avg(n) AS mean, sum(n * n) / count(*) - avg(n) * avg(n) AS var FROM cells),
nb AS (
  SELECT a.x, a.y, a.t, a.n, count(*) AS w_len, CAST(sum(b.n) AS BIGINT) AS w_sum
  FROM cells a JOIN cells b
    ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1 AND b.t BETWEEN a.t - 1 AND a.t + 1
  GROUP BY a.x, a.y, a.t, a.n
),
z AS (
  SELECT nb.*, CASE WHEN m.nc >= 2 AND m.var > 0 AND nb.w_len <> m.nc
    THEN (nb.w_sum - m.mean * nb.w_len) / sqrt(nb.w_len * (m.nc - nb.w_len) * m.var / (m.nc - 1.0e0)) END AS z
  FROM nb, m
)
SELECT x, y, t, n, w_len, w_sum, z, {_p('z')} AS p FROM z
"""

CELL_TIME_SERIES_SQL = f"""
WITH r AS (SELECT * FROM ({_VALID_RUNS}) v WHERE run_id = 104),
c AS (SELECT * FROM ({_run_cube(104)}) q WHERE t BETWEEN 0 AND (SELECT n_t - 1 FROM r)),
places AS (SELECT DISTINCT x, y FROM c)
SELECT p.x, p.y, CAST(s.range AS BIGINT) AS t, coalesce(c.n, 0) AS n
FROM places p, r, LATERAL range(r.n_t) s
LEFT JOIN c ON c.x = p.x AND c.y = p.y AND c.t = s.range
"""

RUN_SUMMARY_SQL = f"""
WITH runs AS ({_VALID_RUNS}),
cube AS (
  SELECT r.run_id, CAST(floor(abs(r.lon_min - p.lon) / r.cell_size_deg) AS BIGINT) AS x,
         CAST(floor(abs(r.lat_min - p.lat) / r.cell_size_deg) AS BIGINT) AS y,
         CAST((epoch_ms(p.ts) - r.origin_ms) // r.step_ms AS BIGINT) AS t, count(*) AS n
  FROM ({POINT_LINES}) p JOIN runs r ON p.lat BETWEEN r.lat_min AND r.lat_max AND p.lon BETWEEN r.lon_min AND r.lon_max
  WHERE p.ts IS NOT NULL
  GROUP BY ALL
),
m AS (SELECT run_id, CAST(sum(n) AS BIGINT) AS lines, count(*) AS occupied_cells, avg(n) AS mean,
             var_samp(n) AS variance FROM cube GROUP BY run_id),
h AS (SELECT run_id, count(*) FILTER (WHERE zscore > 0) AS hot_cells, count(*) FILTER (WHERE zscore < 0) AS cold_cells
      FROM ({HOTSPOTS_PER_RUN_SQL}) q GROUP BY run_id)
SELECT r.run_id, coalesce(m.lines, 0) AS lines, coalesce(m.occupied_cells, 0) AS occupied_cells, m.mean, m.variance,
       coalesce(h.hot_cells, 0) AS hot_cells, coalesce(h.cold_cells, 0) AS cold_cells
FROM runs r LEFT JOIN m USING (run_id) LEFT JOIN h USING (run_id)
"""

APPROX_HEAVY_PLACES_SQL = f"""
WITH places AS (SELECT x, y, CAST(sum(n) AS BIGINT) AS est_lines FROM ({SPACE_TIME_CUBE_SQL}) c GROUP BY x, y)
SELECT x, y, est_lines FROM places WHERE est_lines >= (SELECT sum(est_lines) FROM places) * 0.001e0
"""

HOTSPOT_CLUSTERS_SQL = f"""
WITH RECURSIVE hot AS (
  SELECT cell_x AS x, cell_y AS y, time_step AS t, (time_step * 441 + cell_y) * 559 + cell_x AS id
  FROM ({HOTSPOTS_SQL}) h WHERE zscore > 0
),
edges AS (
  SELECT a.id AS a, b.id AS b FROM hot a JOIN hot b
    ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1 AND b.t BETWEEN a.t - 1 AND a.t + 1
),
reach(node, label) AS (
  SELECT id, id FROM hot
  UNION
  SELECT e.b, r.label FROM reach r JOIN edges e ON e.a = r.node
),
labels AS (SELECT node, min(label) AS label FROM reach GROUP BY node),
sizes AS (SELECT label, count(*) AS cluster_size FROM labels GROUP BY label)
SELECT h.x AS cell_x, h.y AS cell_y, h.t AS time_step,
       c.x AS cluster_x, c.y AS cluster_y, c.t AS cluster_t, s.cluster_size
FROM labels l JOIN hot h ON h.id = l.node JOIN hot c ON c.id = l.label JOIN sizes s ON s.label = l.label
"""

HOTSPOT_CLUSTER_SUMMARY_SQL = f"""
WITH m AS ({HOTSPOT_CLUSTERS_SQL}),
rows AS (
  SELECT m.*, c.n, h.zscore FROM m
  LEFT JOIN ({SPACE_TIME_CUBE_SQL}) c ON c.x = m.cell_x AND c.y = m.cell_y AND c.t = m.time_step
  LEFT JOIN ({HOTSPOTS_SQL}) h ON h.cell_x = m.cell_x AND h.cell_y = m.cell_y AND h.time_step = m.time_step
)
SELECT cluster_x, cluster_y, cluster_t, count(*) AS cells, CAST(sum(n) AS BIGINT) AS trips,
       max(zscore) AS peak_zscore, min(cell_x) AS x_min, max(cell_x) AS x_max, min(cell_y) AS y_min,
       max(cell_y) AS y_max, min(time_step) AS t_min, max(time_step) AS t_max,
       max(time_step) - min(time_step) + 1 AS duration_steps
FROM rows GROUP BY cluster_x, cluster_y, cluster_t
"""

HOTSPOT_CLUSTER_TRACKS_SQL = f"""
WITH m AS ({HOTSPOT_CLUSTERS_SQL}),
rows AS (SELECT m.*, h.zscore FROM m JOIN ({HOTSPOTS_SQL}) h
           ON h.cell_x = m.cell_x AND h.cell_y = m.cell_y AND h.time_step = m.time_step),
per_slice AS (SELECT cluster_x, cluster_y, cluster_t, time_step, avg(cell_x) AS cx, avg(cell_y) AS cy,
                     max(zscore) AS slice_peak FROM rows GROUP BY ALL),
ends AS (
  SELECT cluster_x, cluster_y, cluster_t, min(time_step) AS first_step, max(time_step) AS last_step,
         max({{'p': slice_peak, 't': time_step}}).t AS peak_step, count(*) AS active_steps,
         arg_min(cx, time_step) AS start_x, arg_min(cy, time_step) AS start_y,
         arg_max(cx, time_step) AS end_x, arg_max(cy, time_step) AS end_y
  FROM per_slice GROUP BY ALL
)
SELECT cluster_x, cluster_y, cluster_t, first_step, peak_step, last_step, active_steps,
       start_x, start_y, end_x, end_y,
       sqrt((end_x - start_x) * (end_x - start_x) + (end_y - start_y) * (end_y - start_y)) AS drift_cells
FROM ends
"""
