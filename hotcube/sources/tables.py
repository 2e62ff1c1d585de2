"""Reading the feed's tables from a folder of Parquet files.

Each table is one Parquet file or directory named ``<table>.parquet`` inside the
folder.  Reads are lazy: column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TRIP_RECORDS = "trip_records"
TRIP_FILES = "trip_files"
GRID_RUNS = "grid_runs"
TAXI_STANDS = "taxi_stands"
STAND_LINKS = "stand_links"
ZONES = "zones"

# Columns of a trip line as the feed stores them, in table order.
TRIP_LINE_COLUMNS = (
    "trip_id", "file_id", "ingested_at", "vendor_id", "medallion",
    "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "pickup_longitude", "pickup_latitude", "rate_code_id", "store_and_fwd_flag",
    "dropoff_longitude", "dropoff_latitude", "payment_type", "fare_amount", "tip_amount",
    "total_amount",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def trip_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRIP_RECORDS)


def trip_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRIP_FILES)


def grid_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, GRID_RUNS)


def taxi_stands(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TAXI_STANDS)


def stand_links(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STAND_LINKS)


def zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ZONES)
