"""Each job against an independent SQL statement of its result, run in DuckDB on sf0.01."""

import math
import os

import duckdb
import pytest

from hotcube.plans import cluster_jobs, hotspot_jobs, incremental_jobs, point_jobs, report_jobs, run_jobs, sql_checks, stand_jobs
from hotcube.streaming import stream_jobs

TABLES = ("trip_records", "trip_files", "grid_runs", "taxi_stands", "stand_links")

CASES = [
    ("hotspots", hotspot_jobs.hotspots, sql_checks.HOTSPOTS_SQL, True),
    ("hotspots_keep_strongest", hotspot_jobs.hotspots_keep_strongest, sql_checks.HOTSPOTS_KEEP_STRONGEST_SQL, True),
    ("hotspots_legacy_box", hotspot_jobs.hotspots_legacy_box, sql_checks.HOTSPOTS_LEGACY_BOX_SQL, True),
    ("hotspots_population_variance", hotspot_jobs.hotspots_population_variance,
     sql_checks.HOTSPOTS_POPULATION_VARIANCE_SQL, True),
    ("space_time_cube", hotspot_jobs.space_time_cube_job, sql_checks.SPACE_TIME_CUBE_SQL, False),
    ("gi_star", hotspot_jobs.gi_star, sql_checks.GI_STAR_SQL, False),
    ("cube_sample_moments", hotspot_jobs.cube_sample_moments, sql_checks.CUBE_SAMPLE_MOMENTS_SQL, False),
    ("cube_population_moments", hotspot_jobs.cube_population_moments, sql_checks.CUBE_POPULATION_MOMENTS_SQL, False),
    ("neighbour_join", hotspot_jobs.neighbour_join, sql_checks.NEIGHBOUR_JOIN_SQL, False),
    ("neighbourhood_bounds", hotspot_jobs.neighbourhood_bounds, sql_checks.NEIGHBOURHOOD_BOUNDS_SQL, False),
    ("scored_cells", hotspot_jobs.scored_cells, sql_checks.SCORED_CELLS_SQL, False),
    ("top_hotspots", hotspot_jobs.top_hotspots, sql_checks.TOP_HOTSPOTS_SQL, True),
    ("trip_points", point_jobs.trip_points, sql_checks.TRIP_POINTS_SQL, False),
    ("bbox_filter", point_jobs.bbox_filter, sql_checks.BBOX_FILTER_SQL, False),
    ("point_to_cell", point_jobs.point_to_cell, sql_checks.POINT_TO_CELL_SQL, False),
    ("axis_cells", point_jobs.axis_cells, sql_checks.AXIS_CELLS_SQL, False),
    ("trip_time_slices", point_jobs.trip_time_slices, sql_checks.TRIP_TIME_SLICES_SQL, False),
    ("trip_points_load", point_jobs.trip_points_load, sql_checks.TRIP_POINTS_LOAD_SQL, False),
    ("trip_quarantine", point_jobs.trip_quarantine, sql_checks.TRIP_QUARANTINE_SQL, False),
    ("trip_quality_by_file", point_jobs.trip_quality_by_file, sql_checks.TRIP_QUALITY_BY_FILE_SQL, False),
    ("file_reconciliation", point_jobs.file_reconciliation, sql_checks.FILE_RECONCILIATION_SQL, False),
    ("pickup_hotspots", hotspot_jobs.pickup_hotspots, sql_checks.PICKUP_HOTSPOTS_SQL, True),
    ("hotspots_dedup", hotspot_jobs.hotspots_dedup, sql_checks.HOTSPOTS_DEDUP_SQL, True),
    ("trip_lines_dedup", point_jobs.trip_lines_dedup, sql_checks.TRIP_LINES_DEDUP_SQL, False),
    ("normal_tails", hotspot_jobs.normal_tails, sql_checks.NORMAL_TAILS_SQL, False),
    ("cold_spots", hotspot_jobs.cold_spots, sql_checks.COLD_SPOTS_SQL, True),
    ("hotspots_with_places", report_jobs.hotspots_with_places, sql_checks.HOTSPOTS_WITH_PLACES_SQL, True),
    ("slice_activity", report_jobs.slice_activity, sql_checks.SLICE_ACTIVITY_SQL, False),
    ("hotspot_persistence", report_jobs.hotspot_persistence, sql_checks.HOTSPOT_PERSISTENCE_SQL, False),
    ("monthly_hotspots", report_jobs.monthly_hotspots, sql_checks.MONTHLY_HOTSPOTS_SQL, True),
    ("trip_hotspot_tags", report_jobs.trip_hotspot_tags, sql_checks.TRIP_HOTSPOT_TAGS_SQL, False),
    ("stand_hotspot_exposure", report_jobs.stand_hotspot_exposure, sql_checks.STAND_HOTSPOT_EXPOSURE_SQL, False),
    ("stand_moments", stand_jobs.stand_moments, sql_checks.STAND_MOMENTS_SQL, False),
    ("gi_star_sites", stand_jobs.gi_star_sites, sql_checks.GI_STAR_SITES_SQL, False),
    ("stand_hotspots", stand_jobs.stand_hotspots, sql_checks.STAND_HOTSPOTS_SQL, True),
    ("stand_link_audit", stand_jobs.stand_link_audit, sql_checks.STAND_LINK_AUDIT_SQL, False),
    ("run_validation", run_jobs.run_validation, sql_checks.RUN_VALIDATION_SQL, False),
    ("time_axis", run_jobs.time_axis, sql_checks.TIME_AXIS_SQL, False),
    ("hotspots_per_run", run_jobs.hotspots_per_run, sql_checks.HOTSPOTS_PER_RUN_SQL, False),
    ("cube_late_cutoff", stream_jobs.cube_late_cutoff, sql_checks.CUBE_LATE_CUTOFF_SQL, False),
    ("hotspots_stream", stream_jobs.hotspots_stream, sql_checks.HOTSPOTS_SQL, True),
    ("trip_points_stream_load", stream_jobs.trip_points_stream_load, sql_checks.TRIP_POINTS_LOAD_SQL, False),
    ("trip_points_merge", incremental_jobs.trip_points_merge, sql_checks.TRIP_POINTS_LOAD_SQL, False),
    ("cell_export", hotspot_jobs.cell_export, sql_checks.CELL_EXPORT_SQL, False),
    ("hotspots_csv_sink", hotspot_jobs.hotspots_csv_sink, sql_checks.HOTSPOTS_SQL, True),
    ("late_arrival_profile", point_jobs.late_arrival_profile, sql_checks.LATE_ARRIVAL_PROFILE_SQL, False),
    ("cube_upsert_by_file", incremental_jobs.cube_upsert_by_file, sql_checks.CUBE_UPSERT_BY_FILE_SQL, False),
    ("grid_cells", run_jobs.grid_cells, sql_checks.GRID_CELLS_SQL, False),
    ("cell_ground_size", run_jobs.cell_ground_size, sql_checks.CELL_GROUND_SIZE_SQL, False),
    ("gi_star_dense", run_jobs.gi_star_dense, sql_checks.GI_STAR_DENSE_SQL, False),
    ("cell_time_series", run_jobs.cell_time_series, sql_checks.CELL_TIME_SERIES_SQL, False),
    ("run_summary", run_jobs.run_summary, sql_checks.RUN_SUMMARY_SQL, False),
    ("approx_heavy_places", report_jobs.approx_heavy_places, sql_checks.APPROX_HEAVY_PLACES_SQL, False),
    ("hotspot_clusters", cluster_jobs.hotspot_clusters, sql_checks.HOTSPOT_CLUSTERS_SQL, False),
    ("hotspot_cluster_summary", cluster_jobs.hotspot_cluster_summary, sql_checks.HOTSPOT_CLUSTER_SUMMARY_SQL, False),
    ("hotspot_cluster_tracks", cluster_jobs.hotspot_cluster_tracks, sql_checks.HOTSPOT_CLUSTER_TRACKS_SQL, False),
]


@pytest.fixture(scope="module")
def duck(data_root):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


# Rounded scores may differ by one unit of the last place at a half-way point.
ROUNDED = {"zscore", "pvalue", "peak_zscore"}


def _close(a, b, column) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= max(1.01e-4 if column in ROUNDED else 0, 1e-9 * max(abs(a), abs(b)), 1e-12)
    return a == b


@pytest.mark.parametrize("name, job, sql, ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, duck, name, job, sql, ordered):
    folder, con = duck
    df = job(spark, folder)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    assert len(got) == len(want)
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
        width = len(df.columns)
        key = [i for i, f in enumerate(df.schema.fields) if f.dataType.typeName() not in ("double",)]
        got = sorted(got, key=lambda r: tuple(repr(r[i]) for i in key))
        want = sorted(want, key=lambda r: tuple(repr(r[i]) for i in key))
        assert all(len(r) == width for r in got)
    mismatches = [(g, w) for g, w in zip(got, want) if not all(map(_close, g, w, df.columns))]
    assert not mismatches[:5]
