"""Streaming ingest of trip CSV files as they land in a directory.

The file source remembers which files it has read (in the checkpoint), so a restart
never reads a file twice.  Each micro-batch aligns its files by their own headers and
writes its rows into the partition ``batch_id=<id>`` of the output table with dynamic
partition overwrite, so a batch replayed after a failure replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.sources.csv import TRIP_CSV_COLUMNS, read_by_header

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def run_csv_ingest(
    spark: SparkSession,
    directory: str,
    checkpoint: str,
    table: str,
    columns: tuple[str, ...] = TRIP_CSV_COLUMNS,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append every new ``*.csv`` file directly in ``directory`` to ``table``; stop when caught up."""
    # This source only lists files as long as their content is not asked for.
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA).option("pathGlobFilter", "*.csv")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # The stream only says which files are new; each is then read by its own header.
    arrived = reader.load(directory).select(F.col("_metadata.file_path").alias("file_path"))

    def store(batch: DataFrame, batch_id: int) -> None:
        paths = [row.file_path for row in batch.distinct().collect()]
        if not paths:
            return
        rows = read_by_header(spark, paths, columns)
        (
            rows.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(table)
        )

    query = (
        arrived.writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_ingested(spark: SparkSession, table: str, columns: tuple[str, ...] = TRIP_CSV_COLUMNS) -> DataFrame:
    """Every ingested line: the named text columns plus ``file_name``."""
    return spark.read.parquet(table).select(*columns, "file_name")
