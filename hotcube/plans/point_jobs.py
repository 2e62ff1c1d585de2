"""Jobs that parse, validate, de-duplicate and audit raw trip lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hotcube.functions.binning import floor_div, slice_start
from hotcube.functions.parse import strip_text
from hotcube.operators.points import (
    BAD_COORDINATES, BAD_TIME, OUTSIDE_BOX, axis_cells as axis_cells_of, box_filter, cell_of_point,
    distinct_lines, distinct_trips, parse_points, parse_time, reject_reason, time_slices, validated_trips,
)
from hotcube.sources.points_store import read_points, read_quarantine, write_points_store
from hotcube.sources.tables import trip_files, trip_records
from hotcube.sources.workspace import fresh_path
from hotcube.specs import DEFAULT_GRID, DEFAULT_TIME, DROPOFF_COLUMNS


def _points(spark: SparkSession, folder: str) -> DataFrame:
    lines = trip_records(spark, folder).select("trip_id", "file_id", *DROPOFF_COLUMNS)
    parsed = parse_points(lines, DROPOFF_COLUMNS, ("dropoff_time", "lat", "lon"))
    # Parsed first: Spark removes repeats of fixed-width columns by hashing, those of text by sorting.
    return distinct_trips(parsed.select("trip_id", "file_id", "dropoff_time", "lat", "lon"))


def trip_points(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trip: drop-off time and coordinates parsed from text (NULL where unreadable)."""
    return _points(spark, folder)


def bbox_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose parsed drop-off point lies inside the closed default box."""
    return box_filter(_points(spark, folder), DEFAULT_GRID).select("trip_id", "lat", "lon")


def point_to_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip's grid cell ``(y, x)``, both NULL unless the point lies inside the box."""
    return cell_of_point(_points(spark, folder), DEFAULT_GRID).select("trip_id", "y", "x")


def axis_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip's latitude and longitude cell indices, each NULL only when its own coordinate is out of range."""
    return axis_cells_of(_points(spark, folder), DEFAULT_GRID).select("trip_id", "y", "x")


def trip_time_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip with a readable drop-off time: its two-hour slice and the slice's nominal start."""
    points = _points(spark, folder).filter(F.col("dropoff_time").isNotNull())
    sliced = time_slices(points, DEFAULT_TIME, ts="dropoff_time")
    return sliced.select("trip_id", "dropoff_time", "t", slice_start(F.col("t"), DEFAULT_TIME).alias("slice_start"))


def load_points(spark: SparkSession, folder: str, path: str, mode: str = "errorifexists") -> str:
    """Validate every trip once and write the points table and the quarantine under ``path``."""
    write_points_store(validated_trips(trip_records(spark, folder), DEFAULT_GRID), path, mode)
    return path


def trip_points_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write usable points and the quarantine to a fresh store; return the usable points read back."""
    path = load_points(spark, folder, fresh_path(spark, "trip_points"))
    return read_points(spark, path)


def trip_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the store; return the rejected trips with the first reason they cannot be counted."""
    path = load_points(spark, folder, fresh_path(spark, "trip_points"))
    return read_quarantine(spark, path)


def trip_lines_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trip id with all its original columns (repeated lines are exact copies)."""
    return distinct_lines(trip_records(spark, folder))


def trip_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: lines, repeats, and trips usable or rejected for each reason.

    Lines are parsed and reduced to one row per ``(file_id, trip_id)`` with its line count
    (combined map-side), then summed per file.  Files without lines get zeros.
    """
    lines = trip_records(spark, folder).select("trip_id", "file_id", *DROPOFF_COLUMNS)
    parsed = parse_points(lines, DROPOFF_COLUMNS, ("dropoff_time", "lat", "lon"))
    per_trip = parsed.groupBy("file_id", "trip_id").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in ("dropoff_time", "lat", "lon")]
    ).withColumn("reason", reject_reason(DEFAULT_GRID, ts="dropoff_time"))
    reason = F.col("reason")
    trips = per_trip.groupBy("file_id").agg(
        F.sum("copies").alias("lines"),
        F.count(F.lit(1)).alias("distinct_trips"),
        F.count(F.when(reason == BAD_TIME, 1)).alias("bad_time"),
        F.count(F.when(reason == BAD_COORDINATES, 1)).alias("bad_coordinates"),
        F.count(F.when(reason == OUTSIDE_BOX, 1)).alias("outside_box"),
        F.count(F.when(reason.isNull(), 1)).alias("usable"),
    )
    zero = F.lit(0).cast("bigint")
    out = trip_files(spark, folder).select("file_id", "file_name").join(trips, "file_id", "left")
    cols = ["lines", "distinct_trips", "bad_time", "bad_coordinates", "outside_box", "usable"]
    out = out.select("file_id", "file_name", *[F.coalesce(c, zero).alias(c) for c in cols])
    return out.select(
        "file_id", "file_name", "lines", "distinct_trips",
        (F.col("lines") - F.col("distinct_trips")).alias("repeated_lines"),
        "bad_time", "bad_coordinates", "outside_box", "usable",
    )


def file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered file's declared line count against the lines actually received."""
    actual = trip_records(spark, folder).groupBy("file_id").agg(F.count(F.lit(1)).alias("actual_lines"))
    files = trip_files(spark, folder).select("file_id", "file_name", "declared_rows")
    out = files.join(actual, "file_id", "left").withColumn(
        "actual_lines", F.coalesce("actual_lines", F.lit(0).cast("bigint"))
    )
    declared, got = F.col("declared_rows"), F.col("actual_lines")
    return out.select(
        "file_id", "file_name", "declared_rows", "actual_lines",
        F.when(declared.isNotNull(), got - declared).alias("difference"),
        F.when(declared.isNull(), F.lit("undeclared"))
        .when(got == declared, F.lit("match"))
        .when(got < declared, F.lit("short"))
        .otherwise(F.lit("over")).alias("status"),
        F.col("file_name").endswith(".csv").alias("is_trip_file"),
    )


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per drop-off month: how late trips reach the feed (counts over 1 and 10 days, maximum, exact p99).

    The 99th percentile is exact without sorting trips: lateness is counted per whole
    second within each month, and a running total over those distinct values (at most
    one row per second of lateness) finds the first value that covers 99% of the month.
    """
    lines = trip_records(spark, folder).select("trip_id", "ingested_at", "tpep_dropoff_datetime")
    parsed = parse_time(lines, "tpep_dropoff_datetime", "dropoff_time").filter(F.col("dropoff_time").isNotNull())
    text = strip_text(F.col("tpep_dropoff_datetime"))
    micros = F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("dropoff_time"))
    # The month as a number, so that repeats are removed by hashing.
    trips = distinct_trips(parsed.select(
        "trip_id", (F.substring(text, 1, 4).cast("int") * 100 + F.substring(text, 6, 2).cast("int")).alias("month"),
        floor_div(micros, 1_000_000).alias("lateness_s"),
    ))
    histogram = trips.groupBy("month", "lateness_s").agg(F.count(F.lit(1)).alias("k"))
    by_month = Window.partitionBy("month")
    running = Window.partitionBy("month").orderBy("lateness_s").rowsBetween(Window.unboundedPreceding, 0)
    ranked = histogram.select(
        "month", "lateness_s", "k",
        F.sum("k").over(running).alias("covered"),
        F.sum("k").over(by_month).alias("trips"),
    )
    # Integer form of covered >= 0.99 * trips, free of rounding: 100 * covered >= 99 * trips.
    p99 = F.min(F.when(F.col("covered") * 100 >= F.col("trips") * 99, F.col("lateness_s")))
    return ranked.groupBy("month").agg(
        F.first("trips").alias("trips"),
        F.sum(F.when(F.col("lateness_s") > 86_400, F.col("k")).otherwise(0)).alias("late_1d"),
        F.sum(F.when(F.col("lateness_s") > 864_000, F.col("k")).otherwise(0)).alias("late_10d"),
        F.max("lateness_s").alias("max_lateness_s"),
        p99.alias("p99_lateness_s"),
    ).select(
        F.format_string("%04d-%02d", F.floor(F.col("month") / 100), F.col("month") % 100).alias("month"),
        "trips", F.col("late_1d").cast("bigint").alias("late_1d"),
        F.col("late_10d").cast("bigint").alias("late_10d"), "max_lateness_s", "p99_lateness_s",
    )
