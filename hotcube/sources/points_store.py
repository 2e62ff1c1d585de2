"""The validated points store: usable drop-off points and the quarantine, written in one pass.

Both tables come from a single write of the validated trips, partitioned by
``status`` (``usable`` or ``rejected``), so the raw lines are read and parsed once.
Reading one of them prunes to its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINT_COLUMNS = ("trip_id", "file_id", "ingested_at", "dropoff_time", "lat", "lon")
QUARANTINE_COLUMNS = ("trip_id", "file_id", "reason", "raw_time", "raw_lat", "raw_lon")


def write_points_store(validated: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write validated trips (see ``validated_trips``) as the points table and the quarantine."""
    status = F.when(F.col("reason").isNull(), F.lit("usable")).otherwise(F.lit("rejected"))
    (
        validated.select(*POINT_COLUMNS, "reason", "raw_time", "raw_lat", "raw_lon", status.alias("status"))
        .write.mode(mode).partitionBy("status").parquet(path)
    )


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """The usable points: ``trip_id, file_id, ingested_at, dropoff_time, lat, lon``."""
    return spark.read.parquet(path).filter(F.col("status") == "usable").select(*POINT_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rejected lines: ``trip_id, file_id, reason, raw_time, raw_lat, raw_lon``."""
    return spark.read.parquet(path).filter(F.col("status") == "rejected").select(*QUARANTINE_COLUMNS)
