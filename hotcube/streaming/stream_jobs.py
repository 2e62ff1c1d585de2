"""Structured Streaming jobs over trip lines that land as Parquet files in a directory.

Every job keeps its progress (and, for aggregations, its state) in a checkpoint
location, so it can be stopped and restarted at any point: lines counted before a
stop are never counted again.  ``trigger(availableNow=True)`` processes whatever has
arrived and stops; a long-running deployment uses a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hotcube.functions.binning import trunc_div
from hotcube.functions.parse import parse_utc_timestamp
from hotcube.operators.points import validated_trips
from hotcube.plans import core
from hotcube.sources.points_store import POINT_COLUMNS, QUARANTINE_COLUMNS
from hotcube.sources.tables import TRIP_RECORDS, table_path
from hotcube.sources.workspace import fresh_path
from hotcube.specs import DEFAULT_GRID
from hotcube.streaming.published import publish, read_latest, read_newest_rows

RESULT_SCHEMA = "cell_x bigint, cell_y bigint, time_step bigint, zscore double, pvalue double"
LATE_SCHEMA = "x bigint, y bigint, t bigint, n_on_time bigint, n_late bigint"
# Lines reaching the feed more than this long after drop-off are late.
LATENESS_ALLOWANCE_S = 48 * 3600


def trip_line_stream(
    spark: SparkSession,
    directory: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Trip lines as a stream of the Parquet files matching ``pattern`` directly in ``directory``.

    Files are taken in arrival (modification time) order.  The schema is read once from
    the files already present, so the stream never infers it again.
    """
    schema = spark.read.option("pathGlobFilter", pattern).parquet(directory).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(directory)


def run_to_end(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def start_running_hotspots(lines: DataFrame, checkpoint: str, output: str) -> None:
    """Keep running cell counts across batches and publish the hot-spot result after each batch.

    The cube is the streaming aggregation's state (saved with the checkpoint); each
    batch sees the whole current cube (complete mode) and rescores it, because every
    new line changes the global moments and so every z.
    """
    cube = core.binned_lines(lines).groupBy("x", "y", "t").agg(F.count(F.lit(1)).alias("n"))

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # scoring reads the cube twice
        try:
            publish(core.hotspots_of_cube(batch), batch_id, output)
        finally:
            batch.unpersist()

    run_to_end(cube.writeStream.outputMode("complete").foreachBatch(publish_batch), checkpoint)


def start_late_cutoff(lines: DataFrame, checkpoint: str, output: str, allowance_s: int = LATENESS_ALLOWANCE_S) -> None:
    """Running cell counts split into on-time lines and lines that arrived after ``allowance_s``.

    Each batch publishes only the cells that it changed; :func:`read_late_cutoff` reads them.
    """
    binned = core.binned_lines(lines, keep=("ingested_at", "tpep_dropoff_datetime"))
    ts = parse_utc_timestamp(F.col("tpep_dropoff_datetime"))
    late = (F.unix_micros(F.col("ingested_at")) - F.unix_micros(ts)) > F.lit(allowance_s * 1_000_000)
    counts = binned.groupBy("x", "y", "t").agg(
        F.count(F.when(~late, 1)).alias("n_on_time"),
        F.count(F.when(late, 1)).alias("n_late"),
    )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        publish(batch, batch_id, output)

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(publish_batch), checkpoint)


def read_late_cutoff(spark: SparkSession, output: str) -> DataFrame:
    """The current counts that :func:`start_late_cutoff` has published."""
    return read_newest_rows(spark, output, LATE_SCHEMA, keys=("x", "y", "t"))


# Stored points are partitioned by groups of this many consecutive file ids.
FILES_PER_GROUP = 1000


def _stored_keys(spark: SparkSession, path: str, first: int, last: int) -> DataFrame | None:
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:
        return None
    return stored.filter(F.col("file_group").between(first, last)).select("trip_id")


def start_points_load(lines: DataFrame, checkpoint: str, points_path: str, quarantine_path: str) -> None:
    """Split arriving lines into usable points and quarantined lines, each trip stored once.

    Repeated lines are exact copies, so they share their file.  The stored tables are
    partitioned by file group, and each batch is de-duplicated on ``trip_id`` and
    anti-joined only with the stored partitions in its range of file groups, so the
    work per batch grows with the batch, not with everything stored so far.  A batch
    replayed after a failure finds its own rows and adds nothing twice.
    """
    def store_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checked = validated_trips(batch, DEFAULT_GRID).withColumn(
            "file_group", trunc_div(F.col("file_id"), F.lit(FILES_PER_GROUP))
        ).persist()
        try:
            first, last = checked.agg(F.min("file_group"), F.max("file_group")).first()
            if first is None:
                return
            for path, keep, columns in (
                (points_path, F.col("reason").isNull(), POINT_COLUMNS),
                (quarantine_path, F.col("reason").isNotNull(), QUARANTINE_COLUMNS),
            ):
                rows = checked.filter(keep).select(*columns, "file_group")
                for stored_path in (points_path, quarantine_path):
                    stored = _stored_keys(spark, stored_path, first, last)
                    if stored is not None:
                        rows = rows.join(stored, "trip_id", "left_anti")
                rows.write.mode("append").partitionBy("file_group").parquet(path)
        finally:
            checked.unpersist()

    run_to_end(lines.writeStream.foreachBatch(store_batch), checkpoint)


def feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The feed table as a stream, whether it is stored as one Parquet file or as a folder of them."""
    # Braces make the path a pattern: a stream takes a single file only from a pattern.
    return trip_line_stream(spark, table_path(folder, f"{{{TRIP_RECORDS}}}"))


def hotspots_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming hot-spot job over the feed table to completion; return the published result."""
    base = fresh_path(spark, "hotspots_stream")
    start_running_hotspots(feed_stream(spark, folder), f"{base}/checkpoint", f"{base}/result")
    return core_sorted(read_latest(spark, f"{base}/result", RESULT_SCHEMA))


def core_sorted(result: DataFrame) -> DataFrame:
    return result.orderBy(F.col("zscore").desc(), "cell_x", "cell_y", "time_step")


def cube_late_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming cell counts with a 48-hour lateness allowance, run to completion."""
    base = fresh_path(spark, "late_cutoff")
    start_late_cutoff(feed_stream(spark, folder), f"{base}/checkpoint", f"{base}/result")
    return read_late_cutoff(spark, f"{base}/result")


def trip_points_stream_load(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming validation of the feed, run to completion; return the stored points table."""
    base = fresh_path(spark, "points_stream")
    start_points_load(feed_stream(spark, folder), f"{base}/checkpoint", f"{base}/points", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/points").select(*POINT_COLUMNS)

