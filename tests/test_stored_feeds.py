"""Streams over a feed table that is stored as a folder of Parquet files."""

import os
from datetime import timedelta

import pytest

from hotcube.streaming import slice_alerts, stream_jobs
from test_jobs import LINE_SCHEMA, ORIGIN


@pytest.mark.parametrize("job", [
    stream_jobs.cube_late_cutoff,
    stream_jobs.hotspots_stream,
    slice_alerts.slice_close_stream,
    stream_jobs.trip_points_stream_load,
])
def test_a_feed_in_several_files_gives_the_rows_of_one_file(spark, scratch, job):
    # Made up: places that do not touch, every tenth with two lines, and one line of the next day.
    places = [k for k in range(100) for _ in range(2 if k % 10 == 0 else 1)]
    rows = [(i, 1, ORIGIN + timedelta(hours=1), "2015-01-01 00:30:00", f"{40.5 + 0.003 * k:.4f}", "-74.0") for i, k in enumerate(places)]
    rows.append((len(rows), 1, ORIGIN + timedelta(days=1), "2015-01-01 23:30:00", "40.5", "-74.0"))
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    results = []
    for files in (1, 3):
        folder = os.path.join(scratch, str(files))
        lines.repartition(files).write.parquet(os.path.join(folder, "trip_records.parquet"))
        if files == 1:
            part = next(f for f in os.listdir(f"{folder}/trip_records.parquet") if f.endswith(".parquet"))
            folder = os.path.join(scratch, "single")
            os.makedirs(folder)
            os.link(f"{scratch}/1/trip_records.parquet/{part}", f"{folder}/trip_records.parquet")
        results.append(sorted(map(tuple, job(spark, folder).collect())))
    assert results[0] == results[1] and results[0]
