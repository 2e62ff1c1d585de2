"""Results published by streaming jobs, one version per micro-batch.

``foreachBatch`` writes each batch's result into the partition ``batch_id=<id>`` of the
output table with dynamic partition overwrite, so a batch replayed after a failure
replaces its own partition instead of adding rows.  A small log table records the
batches whose result is complete.  Readers take the newest logged version as a whole, or,
where batches publish changed rows only, the newest logged row of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def publish(batch: DataFrame, batch_id: int, table: str) -> None:
    """Write ``batch`` as version ``batch_id`` of ``table`` and log it as complete."""
    spark = batch.sparkSession
    (
        batch.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id").parquet(f"{table}/versions")
    )
    spark.createDataFrame([(int(batch_id),)], "batch_id bigint").write.mode("append").parquet(f"{table}/log")


def latest_batch(spark: SparkSession, table: str) -> int | None:
    try:
        row = spark.read.parquet(f"{table}/log").agg(F.max("batch_id").alias("b")).first()
    except AnalysisException:
        return None
    return None if row is None or row.b is None else int(row.b)


def read_latest(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The newest complete version of ``table`` (empty with ``schema`` before the first batch)."""
    batch = latest_batch(spark, table)
    if batch is None:
        return spark.createDataFrame([], schema)
    columns = [c.strip().split(" ")[0] for c in schema.split(",")]
    versions = spark.read.schema(schema + ", batch_id bigint").parquet(f"{table}/versions")
    return versions.filter(F.col("batch_id") == batch).select(*columns)


def read_newest_rows(spark: SparkSession, table: str, schema: str, keys: tuple[str, ...]) -> DataFrame:
    """Every key's row from the newest complete version that has the key."""
    batch = latest_batch(spark, table)
    if batch is None:
        return spark.createDataFrame([], schema)
    columns = [c.strip().split(" ")[0] for c in schema.split(",")]
    versions = spark.read.schema(schema + ", batch_id bigint").parquet(f"{table}/versions")
    newest = F.max_by(F.struct(*[c for c in columns if c not in keys]), "batch_id").alias("newest")
    complete = versions.filter(F.col("batch_id") <= batch)
    return complete.groupBy(*keys).agg(newest).select(*keys, "newest.*").select(*columns)
