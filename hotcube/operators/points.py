"""From raw trip lines to typed drop-off points and grid cells.

A trip line carries every field as text.  These transforms add typed columns next
to the line; none of them drops or reorders rows unless its name says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.functions.binning import axis_index, axis_index_unchecked, in_box, in_range, slice_index
from hotcube.functions.parse import TIME_FORMAT, parse_decimal, parse_utc_timestamp
from hotcube.specs import DROPOFF_COLUMNS, GridSpec, TimeSpec

# Quarantine reasons, in the order they are checked.
BAD_TIME = "bad_time"
BAD_COORDINATES = "bad_coordinates"
OUTSIDE_BOX = "outside_box"


def parse_points(
    lines: DataFrame,
    columns: tuple[str, str, str] = DROPOFF_COLUMNS,
    names: tuple[str, str, str] = ("ts", "lat", "lon"),
    time_format: str = TIME_FORMAT,
) -> DataFrame:
    """Add a UTC timestamp and two DOUBLE coordinates parsed from the named text columns.

    The parsed values come out of a one-row ``inline`` generator.  Catalyst does not
    push filters below a generator, so every later predicate reads the parsed column
    instead of repeating the pattern match and cast (which a plain projection invites).
    """
    time_col, lat_col, lon_col = columns
    ts_name, lat_name, lon_name = names
    parsed = F.struct(
        parse_utc_timestamp(F.col(time_col), time_format).alias(ts_name),
        parse_decimal(F.col(lat_col)).alias(lat_name),
        parse_decimal(F.col(lon_col)).alias(lon_name),
    )
    return lines.select("*", F.inline(F.array(parsed)))


def parse_time(lines: DataFrame, column: str, name: str = "ts") -> DataFrame:
    """Add one UTC timestamp parsed from a text column (through a generator, as in :func:`parse_points`)."""
    return lines.select("*", F.inline(F.array(F.struct(parse_utc_timestamp(F.col(column)).alias(name)))))


def distinct_trips(lines: DataFrame, key: str = "trip_id") -> DataFrame:
    """One row per trip id.  Repeated feed lines are exact copies, so any copy will do.

    ``dropDuplicates`` plans a partial aggregate before the shuffle, so a trip id that is
    repeated many times is collapsed on the map side.
    """
    return lines.dropDuplicates([key])


# Lines that one task sorts to find repeats, on average.
LINES_PER_TASK = 250_000


def distinct_lines(lines: DataFrame, key: str = "trip_id") -> DataFrame:
    """As :func:`distinct_trips`, for lines with their text columns, which Spark has to sort.

    A task holds about ``LINES_PER_TASK`` lines, however many there are in all.  ``lines`` is counted first,
    so it should be a stored table, where that is cheap.
    """
    tasks = -(-lines.count() // LINES_PER_TASK)
    if tasks > int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        lines = lines.repartition(tasks, key)
    return distinct_trips(lines, key)


def box_filter(points: DataFrame, grid: GridSpec, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Keep points with both coordinates non-null and inside the closed box of ``grid``."""
    return points.filter(in_box(F.col(lat), F.col(lon), grid))


def cell_of_point(points: DataFrame, grid: GridSpec, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add ``y`` and ``x``; both are NULL unless the point lies inside the box."""
    inside = in_box(F.col(lat), F.col(lon), grid)
    return points.withColumns({
        "y": F.when(inside, axis_index_unchecked(F.col(lat), grid.lat_min, grid.cell_size)),
        "x": F.when(inside, axis_index_unchecked(F.col(lon), grid.lon_min, grid.cell_size)),
    })


def axis_cells(points: DataFrame, grid: GridSpec, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add ``y`` and ``x`` independently: each is NULL only when its own coordinate is out of range."""
    return points.withColumns({
        "y": axis_index(F.col(lat), grid.lat_min, grid.lat_max, grid.cell_size),
        "x": axis_index(F.col(lon), grid.lon_min, grid.lon_max, grid.cell_size),
    })


def time_slices(points: DataFrame, time: TimeSpec, ts: str = "ts") -> DataFrame:
    """Add the slice number ``t`` of each time; NULL time gives NULL."""
    return points.withColumn("t", slice_index(F.col(ts), time))


def bin_points(
    points: DataFrame,
    grid: GridSpec,
    time: TimeSpec,
    filter_lat_min: float | None = None,
    ts: str = "ts",
    lat: str = "lat",
    lon: str = "lon",
) -> DataFrame:
    """Keep usable points and give each its cell ``(x, y, t)``.

    A point is usable when its time is known and both coordinates lie in the box.
    ``filter_lat_min`` widens the box southwards for the location filter only: such
    points keep ``x`` and ``t`` but get ``y = NULL``, because they are outside the grid.
    """
    lat_lo = grid.lat_min if filter_lat_min is None else float(filter_lat_min)
    lat_c, lon_c = F.col(lat), F.col(lon)
    keep = (
        F.col(ts).isNotNull() & lat_c.isNotNull() & lon_c.isNotNull()
        & in_range(lat_c, lat_lo, grid.lat_max) & in_range(lon_c, grid.lon_min, grid.lon_max)
    )
    y = (
        axis_index_unchecked(lat_c, grid.lat_min, grid.cell_size)
        if filter_lat_min is None
        else axis_index(lat_c, grid.lat_min, grid.lat_max, grid.cell_size)
    )
    return points.filter(keep).withColumns({
        "x": axis_index_unchecked(lon_c, grid.lon_min, grid.cell_size),
        "y": y,
        "t": slice_index(F.col(ts), time),
    })


def reject_reason(grid: GridSpec, ts: str = "ts", lat: str = "lat", lon: str = "lon") -> Column:
    """The first reason a parsed point cannot be counted, or NULL when it is usable."""
    lat_c, lon_c = F.col(lat), F.col(lon)
    return (
        F.when(F.col(ts).isNull(), F.lit(BAD_TIME))
        .when(lat_c.isNull() | lon_c.isNull(), F.lit(BAD_COORDINATES))
        .when(~in_box(lat_c, lon_c, grid), F.lit(OUTSIDE_BOX))
    )


def validated_trips(
    lines: DataFrame,
    grid: GridSpec,
    columns: tuple[str, str, str] = DROPOFF_COLUMNS,
    carry: tuple[str, ...] = ("file_id", "ingested_at"),
) -> DataFrame:
    """One row per distinct trip id with its parsed point and the first reject ``reason`` (NULL if usable).

    Columns: ``trip_id, carry..., dropoff_time, lat, lon, reason, raw_time, raw_lat, raw_lon``.
    Repeated lines are exact copies, so any copy of a trip will do.
    """
    time_col, lat_col, lon_col = columns
    narrow = lines.select(
        "trip_id", *carry,
        F.col(time_col).alias("raw_time"), F.col(lat_col).alias("raw_lat"), F.col(lon_col).alias("raw_lon"),
    )
    parsed = parse_points(narrow, ("raw_time", "raw_lat", "raw_lon"), ("dropoff_time", "lat", "lon"))
    return distinct_trips(parsed).withColumn("reason", reject_reason(grid, ts="dropoff_time"))
