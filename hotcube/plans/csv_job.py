"""The whole job as a command would run it: a directory of trip CSV files in, a CSV directory out."""

from __future__ import annotations

from pyspark.sql import SparkSession

from hotcube.functions.parse import TIME_FORMAT, time_pattern
from hotcube.plans.core import hotspots
from hotcube.sources.csv import csv_directory_scan, write_csv
from hotcube.specs import (
    DEFAULT_LAT_MAX, DEFAULT_LAT_MIN, DEFAULT_LON_MAX, DEFAULT_LON_MIN, DEFAULT_ORIGIN,
    DROPOFF_COLUMNS, GridSpec, TimeSpec,
)


def run_hotspot_csv_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    cell_size: float = 0.001,
    step_ms: int = 7_200_000,
    overwrite: bool = False,
    columns: tuple[str, str, str] = DROPOFF_COLUMNS,
    box: tuple[float, float, float, float] = (DEFAULT_LAT_MIN, DEFAULT_LAT_MAX, DEFAULT_LON_MIN, DEFAULT_LON_MAX),
    origin: str = DEFAULT_ORIGIN,
    time_format: str = TIME_FORMAT,
) -> str:
    """Read every ``*.csv`` file directly in ``input_dir`` (each by its own header), find the
    significant cells and write them as CSV parts with a header to ``output_dir``.

    ``columns`` names the time, latitude and longitude columns, ``time_format`` tells how times are
    written, ``box`` is the smallest and largest latitude, then longitude, and slice 0 starts at
    ``origin`` (``yyyy-MM-dd HH:mm:ss``, UTC).

    Nothing is written where the settings don't fit: a cell size or step <= 0, an empty box or an
    unknown time format (``ValueError`` before anything is read), or a file without a named column
    (``ValueError`` that names both).  An existing output directory is an error unless
    ``overwrite`` is true.
    """
    time_pattern(time_format)
    grid = GridSpec(*box, cell_size)
    time = TimeSpec.from_text(origin, step_ms)
    result = hotspots(csv_directory_scan(spark, input_dir, columns, columns), grid, time, columns, time_format=time_format)
    write_csv(result, output_dir, "overwrite" if overwrite else "errorifexists")
    return output_dir
