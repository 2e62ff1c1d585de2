"""Space-time clusters of significant hot cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotcube.functions.parse import parse_decimal
from hotcube.operators.components import component_labels, packed_id, touching_edges, unpacked_id
from hotcube.operators.points import cell_of_point
from hotcube.plans import core
from hotcube.sources.tables import trip_records
from hotcube.sources.workspace import fresh_path
from hotcube.specs import DEFAULT_GRID, GridSpec, PICKUP_COLUMNS

# Districts that origins are counted by: the default box in cells of 0.005 degrees.
DISTRICTS = GridSpec(DEFAULT_GRID.lat_min, DEFAULT_GRID.lat_max, DEFAULT_GRID.lon_min, DEFAULT_GRID.lon_max, 0.005)
# Up to this many clustered cells (some 50 bytes each) are sent to every executor.
BROADCAST_CELLS = 1_000_000


def cluster_hot_cells(result: DataFrame, nx: int, ny: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """Group hot result rows (``zscore > 0``) into clusters of touching cells.

    Returns ``cell_x, cell_y, time_step, cluster_x, cluster_y, cluster_t, cluster_size`` and
    the columns of ``result`` named in ``keep``; the label is the member that is smallest by
    ``(time_step, cell_y, cell_x)``.
    """
    hot = result.filter(F.col("zscore") > 0).select(
        F.col("cell_x").alias("x"), F.col("cell_y").alias("y"), F.col("time_step").alias("t"), *keep
    )
    # The hot cells feed several rounds and joins: materialize them once.
    nodes = hot.withColumn("id", packed_id("x", "y", "t", nx, ny)).checkpoint()
    labels = component_labels(nodes.select("id"), touching_edges(nodes))
    labelled = nodes.join(labels, "id")
    # Written first, so that adaptive execution can broadcast the sizes or split a giant cluster's members.
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size")).checkpoint()
    cluster_x, cluster_y, cluster_t = unpacked_id(F.col("label"), nx, ny)
    return labelled.join(sizes, "label").select(
        F.col("x").alias("cell_x"), F.col("y").alias("cell_y"), F.col("t").alias("time_step"),
        cluster_x.alias("cluster_x"), cluster_y.alias("cluster_y"), cluster_t.alias("cluster_t"),
        "cluster_size", *keep,
    )


def _clusters(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    result = core.significant_cells(core.cube_of_lines(trip_records(spark, folder)), keep=("n",))
    return cluster_hot_cells(result, DEFAULT_GRID.max_x + 1, DEFAULT_GRID.max_y + 1, keep)


def hotspot_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each significant hot cell with the label and size of its space-time cluster."""
    return _clusters(spark, folder)


def hotspot_cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per cluster of hot cells: members, trips, peak score and extent."""
    return _clusters(spark, folder, keep=("n", "zscore")).groupBy("cluster_x", "cluster_y", "cluster_t").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum("n").cast("bigint").alias("trips"),
        F.max("zscore").alias("peak_zscore"),
        F.min("cell_x").alias("x_min"), F.max("cell_x").alias("x_max"),
        F.min("cell_y").alias("y_min"), F.max("cell_y").alias("y_max"),
        F.min("time_step").alias("t_min"), F.max("time_step").alias("t_max"),
    ).withColumn("duration_steps", F.col("t_max") - F.col("t_min") + 1)


def cluster_tracks(members: DataFrame) -> DataFrame:
    """Follow each cluster through time: first, peak and last slice and the drift of its centre.

    ``members`` is :func:`cluster_hot_cells` output that keeps ``zscore``. The
    centre of a slice is the mean cell of the cluster's members in that slice; the drift
    is the move of that centre, in cells, from the first slice to the last.
    """
    label = ["cluster_x", "cluster_y", "cluster_t"]
    per_slice = members.groupBy(*label, "time_step").agg(
        F.avg("cell_x").alias("cx"), F.avg("cell_y").alias("cy"), F.max("zscore").alias("slice_peak"),
    )
    ends = per_slice.groupBy(*label).agg(
        F.min("time_step").alias("first_step"),
        F.max("time_step").alias("last_step"),
        F.max(F.struct("slice_peak", F.col("time_step"))).getField("time_step").alias("peak_step"),
        F.min(F.struct("time_step", "cx", "cy")).alias("first"),
        F.max(F.struct("time_step", "cx", "cy")).alias("last"),
        F.count(F.lit(1)).alias("active_steps"),
    )
    dx = F.col("last.cx") - F.col("first.cx")
    dy = F.col("last.cy") - F.col("first.cy")
    return ends.select(
        *label, "first_step", "peak_step", "last_step", "active_steps",
        F.col("first.cx").alias("start_x"), F.col("first.cy").alias("start_y"),
        F.col("last.cx").alias("end_x"), F.col("last.cy").alias("end_y"),
        F.sqrt(dx * dx + dy * dy).alias("drift_cells"),
    )


def hotspot_cluster_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Per cluster of hot cells: when it starts, peaks and ends, and how far its centre moves."""
    return cluster_tracks(_clusters(spark, folder, keep=("zscore",)))


def origins_of_clusters(
    lines: DataFrame, members: DataFrame, districts: GridSpec = DISTRICTS, broadcast_cells: int = BROADCAST_CELLS
) -> DataFrame:
    """Per cluster and pick-up district: the lines that end in the cluster, and their share of it.

    ``lines`` are trip lines, ``members`` is :func:`cluster_hot_cells` output, which is read more
    than once.  Lines picked up at an unknown place or outside the districts' box form a row
    with NULL for the district.

    Lines that end outside hot cells go before anything is shuffled: the clusters' cells are sent to
    all executors.  Where these are more than ``broadcast_cells``, only the places that are ever hot
    are sent (no more than the grid has), and the exact match follows on lines already counted.
    """
    label = ["cluster_x", "cluster_y", "cluster_t"]
    _, lat, lon = PICKUP_COLUMNS
    cells = members.select(F.col("cell_x").alias("x"), F.col("cell_y").alias("y"), F.col("time_step").alias("t"), *label)
    ends = core.binned_lines(lines, keep=(lat, lon))
    few = cells.count() <= broadcast_cells
    if few:
        ends = ends.join(F.broadcast(cells), ["x", "y", "t"])
        keys = label
    else:
        ends = ends.join(F.broadcast(cells.select("x", "y").distinct()), ["x", "y"], "left_semi")
        keys = ["x", "y", "t"]
    parsed = F.inline(F.array(F.struct(parse_decimal(lat).alias("lat"), parse_decimal(lon).alias("lon"))))
    started = cell_of_point(ends.select(*keys, parsed).withColumnsRenamed({"x": "end_x", "y": "end_y"}), districts)
    started = started.withColumnsRenamed({"x": "origin_x", "y": "origin_y", "end_x": "x", "end_y": "y"})
    counted = started.groupBy(*keys, "origin_x", "origin_y").agg(F.count(F.lit(1)).alias("trips"))
    if not few:
        counted = counted.join(cells, ["x", "y", "t"]).groupBy(*label, "origin_x", "origin_y").agg(F.sum("trips").alias("trips"))
    # One row per district and cluster is left, so the window is small.
    whole = F.sum("trips").over(Window.partitionBy(*label))
    return counted.select(*label, "origin_x", "origin_y", "trips", (F.col("trips") / whole).alias("share"))


def hotspot_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Where the trips to each cluster of hot cells come from, by pick-up district."""
    path = fresh_path(spark, "clusters")
    _clusters(spark, folder).write.parquet(path)
    return origins_of_clusters(trip_records(spark, folder), spark.read.parquet(path))
