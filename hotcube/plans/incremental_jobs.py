"""Incremental loads that apply delivered files in order and survive restarts.

A store folder holds versioned snapshots (``v=<k>``) and a ledger of applied files.
Each step applies the next group of pending files (in ``delivered_at`` order, ties
by ``file_id``): it merges their contribution into the newest snapshot, writes the
result as the next version, and only then records the files in the ledger.  A
restart reads the ledger, so an applied file is never applied again.  Every attempt
at a step has folders of its own: what a stopped one left behind is never read.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hotcube.operators.points import validated_trips
from hotcube.plans import core
from hotcube.sources.points_store import POINT_COLUMNS, QUARANTINE_COLUMNS
from hotcube.sources.tables import trip_files, trip_records
from hotcube.sources.workspace import fresh_path
from hotcube.specs import DEFAULT_GRID

# Files applied per step.  Each step rewrites the snapshot, so at scale a step should
# cover many files; a restart repeats at most one unfinished step.
FILES_PER_STEP = 1000


def _ledger(spark: SparkSession, store: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{store}/ledger")
    except AnalysisException:
        return None


def _next_files(files: DataFrame, ledger: DataFrame | None, limit: int) -> list:
    pending = files if ledger is None else files.join(ledger.select("file_id"), "file_id", "left_anti")
    # Only the next group's ids come to the driver, never the whole file list.
    return pending.orderBy("delivered_at", "file_id").limit(limit).select("file_id", "delivered_at").collect()


def _version(ledger: DataFrame | None) -> int:
    if ledger is None:
        return 0
    row = ledger.agg(F.max("version").alias("v")).first()
    return 0 if row.v is None else int(row.v)


def apply_files(
    spark: SparkSession,
    files: DataFrame,
    store: str,
    merge,
    files_per_step: int = FILES_PER_STEP,
    max_steps: int | None = None,
) -> int:
    """Apply pending files in delivery order; ``merge(previous_or_None, file_rows, version, in_range)`` returns the next snapshot.

    ``in_range`` is a filter on ``file_id`` that lets the scan skip the lines of other files.
    A step's ids are recorded in a single ledger file, so after a stop either all of them
    count as applied or none does.

    Returns the newest version.  ``max_steps`` stops early (a planned stop); calling
    again resumes where it stopped.
    """
    steps = 0
    while max_steps is None or steps < max_steps:
        ledger = _ledger(spark, store)
        batch = _next_files(files, ledger, files_per_step)
        if not batch:
            break
        current = _version(ledger)
        previous = spark.read.parquet(f"{store}/v={current}") if current > 0 else None
        order = spark.createDataFrame(
            [(int(r.file_id), i) for i, r in enumerate(batch)], "file_id bigint, position int"
        )
        # The time tells this attempt from an earlier one that was stopped.
        nxt = max(current + 1, time.time_ns() // 1_000_000)
        ids = [int(r.file_id) for r in batch]
        merge(previous, order, nxt, F.col("file_id").between(min(ids), max(ids))).write.parquet(f"{store}/v={nxt}")
        applied = spark.createDataFrame([(i,) for i in ids], "file_id bigint").coalesce(1)
        applied.write.parquet(f"{store}/ledger/version={nxt}")
        steps += 1
    return _version(_ledger(spark, store))


def upsert_cube(spark: SparkSession, lines: DataFrame, files: DataFrame, store: str, **kw) -> DataFrame:
    """Merge each file's cell counts into a stored cube ``(x, y, t, n, last_file_id)``.

    ``last_file_id`` is the last file, in processing order, that added to the cell.
    """
    def merge(previous, order, version, in_range):
        step_lines = lines.filter(in_range).join(F.broadcast(order), "file_id")
        binned = core.binned_lines(step_lines, keep=("file_id", "position"))
        delta = binned.groupBy("x", "y", "t").agg(
            F.count(F.lit(1)).alias("dn"),
            F.max(F.struct("position", "file_id")).getField("file_id").alias("d_last"),
        )
        if previous is None:
            return delta.select("x", "y", "t", F.col("dn").alias("n"), F.col("d_last").alias("last_file_id"))
        joined = previous.join(delta, ["x", "y", "t"], "full_outer")
        return joined.select(
            "x", "y", "t",
            (F.coalesce("n", F.lit(0).cast("bigint")) + F.coalesce("dn", F.lit(0).cast("bigint"))).alias("n"),
            F.coalesce("d_last", "last_file_id").alias("last_file_id"),
        )

    version = apply_files(spark, files, store, merge, **kw)
    if version == 0:
        return spark.createDataFrame([], "x bigint, y bigint, t bigint, n bigint, last_file_id bigint")
    return spark.read.parquet(f"{store}/v={version}")


def merge_points(spark: SparkSession, lines: DataFrame, files: DataFrame, store: str, **kw) -> int:
    """Upsert each file's validated trips by ``trip_id``: usable points and quarantined lines.

    A snapshot keeps both tables (``reason`` NULL for usable points); a newer file's
    row for a trip replaces the stored one.
    """
    columns = list(dict.fromkeys(POINT_COLUMNS + QUARANTINE_COLUMNS))

    def merge(previous, order, version, in_range):
        step = validated_trips(lines.filter(in_range).join(F.broadcast(order.select("file_id")), "file_id"), DEFAULT_GRID)
        step = step.select(*columns)
        if previous is None:
            return step
        return previous.join(step.select("trip_id"), "trip_id", "left_anti").unionByName(step)

    return apply_files(spark, files, store, merge, **kw)


def read_merged_points(spark: SparkSession, store: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{store}/v={version}").filter(F.col("reason").isNull()).select(*POINT_COLUMNS)


def read_merged_quarantine(spark: SparkSession, store: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{store}/v={version}").filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def cube_upsert_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every delivered file's cell counts to a fresh stored cube; return the final cube."""
    files = trip_files(spark, folder).select("file_id", "delivered_at")
    return upsert_cube(spark, trip_records(spark, folder), files, fresh_path(spark, "cube_store"))


def trip_points_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every delivered file's validated points into a fresh store; return the final points table."""
    files = trip_files(spark, folder).select("file_id", "delivered_at")
    store = fresh_path(spark, "points_store")
    version = merge_points(spark, trip_records(spark, folder), files, store)
    if version == 0:
        return spark.createDataFrame(
            [], "trip_id bigint, file_id bigint, ingested_at timestamp, dropoff_time timestamp, lat double, lon double"
        )
    return read_merged_points(spark, store, version)
