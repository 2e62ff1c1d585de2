"""Reports that name city zones instead of grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.functions.binning import cell_center, slice_start
from hotcube.functions.parse import parse_decimal
from hotcube.operators.points import bin_points, distinct_trips, parse_points
from hotcube.operators.zones import ZoneIndex
from hotcube.plans import core
from hotcube.sources.tables import trip_records, zones
from hotcube.sources.workspace import fresh_path
from hotcube.specs import DEFAULT_GRID, DEFAULT_TIME, DROPOFF_COLUMNS

ENDS = ("pickup", "dropoff")


def zones_of_trips(lines: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per trip with the zone and borough of its pick-up and its drop-off, NULL outside all zones."""
    texts = [f"{end}_{axis}" for end in ENDS for axis in ("latitude", "longitude")]
    parsed = F.struct(*(parse_decimal(F.col(c)).alias(f"{c}_deg") for c in texts))
    trips = distinct_trips(lines.select("trip_id", *texts).select("trip_id", F.inline(F.array(parsed))))
    index = ZoneIndex(zones)
    for end in ENDS:
        boroughs = zones.select(F.col("zone_id").alias(f"{end}_zone_id"), F.col("borough").alias(f"{end}_borough"))
        trips = index.zone_of(trips, f"{end}_latitude_deg", f"{end}_longitude_deg", f"{end}_zone_id")
        trips = trips.join(boroughs, f"{end}_zone_id", "left")
    return trips.select("trip_id", *(f"{end}_{c}" for end in ENDS for c in ("zone_id", "borough")))


def trip_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip with the zone and borough of its pick-up and its drop-off."""
    return zones_of_trips(trip_records(spark, folder), zones(spark, folder))


def hotspots_of_zones(lines: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone its drop-offs, its hot cells and when it was hottest; zones without any have a row too.

    A drop-off counts for the zone of its own point, a hot cell for that of its centre.
    """
    index, grid = ZoneIndex(zones), DEFAULT_GRID
    points = bin_points(parse_points(lines.select(*DROPOFF_COLUMNS)), grid, DEFAULT_TIME)
    path = fresh_path(lines.sparkSession, "zone_counts")
    # Written once: the zones' totals and the cells' counts both come from it, after one scan of the lines.
    index.zone_of(points).groupBy("x", "y", "t", "zone_id").agg(F.count("*").alias("n")).write.parquet(path)
    counts = lines.sparkSession.read.parquet(path)

    cube = counts.groupBy("x", "y", "t").agg(F.sum("n").alias("n"))
    hot = core.significant_cells(cube, drop_zero_p=False).filter("zscore > 0").select(
        "time_step", "zscore", cell_center(F.col("cell_y"), grid.lat_min, grid.cell_size).alias("lat"),
        cell_center(F.col("cell_x"), grid.lon_min, grid.cell_size).alias("lon"),
    )
    peak = F.max(F.struct("zscore", (-F.col("time_step")).alias("before")))
    hot = index.zone_of(hot).filter("zone_id IS NOT NULL").groupBy("zone_id").agg(
        F.count("*").alias("hot_cells"), F.countDistinct("time_step").alias("hot_slices"), peak.alias("peak"),
    )
    none = F.lit(0).cast("bigint")
    dropoffs = counts.filter("zone_id IS NOT NULL").groupBy("zone_id").agg(F.sum("n").alias("dropoffs"))
    return zones.select("zone_id", "zone_name", "borough").join(dropoffs, "zone_id", "left").join(hot, "zone_id", "left").select(
        "zone_id", "zone_name", "borough", *(F.coalesce(c, none).alias(c) for c in ("dropoffs", "hot_cells", "hot_slices")),
        F.col("peak.zscore").alias("peak_zscore"), slice_start(-F.col("peak.before"), DEFAULT_TIME).alias("peak_start"),
    )


def zone_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Hot-spot report by named city zone."""
    return hotspots_of_zones(trip_records(spark, folder), zones(spark, folder))
