"""Hot cells of each time slice, published once, as soon as the slice closes.

A slice stays open for lines until ``DELAY_SLICES`` slices after its start.  It is published when the stream
has brought a line that reached the feed at or after that time.  Later lines of the slice go to a table
of their own.

Each micro-batch leaves its results, its late lines, the counts of slices that are still open and the
newest arrival time in folders that carry its number; the last one tells that the batch is complete.
A batch that is repeated after a stop starts from the counts of the one before it and writes the
same folders again, so nothing is lost or published twice.  Counts of closed slices are not carried on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hotcube.functions.binning import slice_start
from hotcube.operators.cube import space_time_cube
from hotcube.operators.gistar import gi_star
from hotcube.operators.results import format_result, significance_filter
from hotcube.plans import core
from hotcube.sources.workspace import fresh_path
from hotcube.specs import DEFAULT_TIME
from hotcube.streaming.stream_jobs import feed_stream, run_to_end

# Slices between the start of a slice and its closing.
DELAY_SLICES = 2

RESULT_SCHEMA = "time_step bigint, cell_x bigint, cell_y bigint, n bigint, zscore double, pvalue double"
_COUNTS = "x bigint, y bigint, t bigint, n bigint"
_MARK = "batch_id bigint, newest timestamp"


def _closing(t: Column) -> Column:
    return slice_start(t + DELAY_SLICES, DEFAULT_TIME)


def _mark(spark: SparkSession, output: str, before: int | None = None):
    """Number and newest arrival time of the last complete batch (before the given one)."""
    try:
        marks = spark.read.schema(_MARK).parquet(f"{output}/complete")
    except AnalysisException:
        return None
    return marks.filter(F.lit(before is None) | (F.col("batch_id") < F.lit(before))).orderBy(F.desc("batch_id")).first()


def hot_cells_per_slice(cube: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Significant hot cells of every slice of ``cube(x, y, t, n)``, each slice scored as if there were no other."""
    alone = cube.withColumn("slice", F.col("t"))
    result = format_result(gi_star(alone, by=("slice",)), keep=("n",))
    hot = significance_filter(result, alpha, drop_zero_p=False).filter("zscore > 0")
    return hot.select("time_step", "cell_x", "cell_y", "n", "zscore", "pvalue")


def start_slice_alerts(lines: DataFrame, checkpoint: str, output: str) -> None:
    """Publish closed slices of a stream of trip lines that come in the order of ``ingested_at``; stop when caught up."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = _mark(spark, output, before=batch_id)
        newest = batch.agg(F.max("ingested_at")).first()[0]
        seen = last.newest if last else None
        newest = max((x for x in (seen, newest) if x is not None), default=None)
        # A line counts if it reached the feed in time and its slice is still open.
        in_time = F.col("ingested_at") < _closing(F.col("t"))
        if seen is not None:
            in_time = in_time & (_closing(F.col("t")) > F.lit(seen))
        binned = core.binned_lines(batch, keep=("trip_id", "file_id", "ingested_at"))
        late = binned.filter(~F.coalesce(in_time, F.lit(False)))
        late.write.mode("overwrite").parquet(f"{output}/late/batch={batch_id}")

        counts = space_time_cube(binned.filter(in_time))
        if last:
            counts = counts.unionByName(spark.read.schema(_COUNTS).parquet(f"{output}/open/batch={last.batch_id}"))
            counts = counts.groupBy("x", "y", "t").agg(F.sum("n").alias("n"))
        counts = counts.persist()
        try:
            closed = F.lit(False) if newest is None else _closing(F.col("t")) <= F.lit(newest)
            hot_cells_per_slice(counts.filter(closed)).write.mode("overwrite").parquet(f"{output}/hot/batch={batch_id}")
            counts.filter(~closed).write.mode("overwrite").parquet(f"{output}/open/batch={batch_id}")
        finally:
            counts.unpersist()
        complete = spark.createDataFrame([(batch_id, newest)], _MARK).coalesce(1)
        complete.write.mode("overwrite").parquet(f"{output}/complete/batch={batch_id}")

    run_to_end(lines.writeStream.foreachBatch(publish), checkpoint)


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """The hot cells of all slices that complete batches have published."""
    last = _mark(spark, output)
    if last is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    published = spark.read.schema(f"{RESULT_SCHEMA}, batch bigint").parquet(f"{output}/hot")
    return published.filter(F.col("batch") <= last.batch_id).drop("batch")


def slice_close_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stream of closing slices over the feed table to completion; return what it published."""
    base = fresh_path(spark, "slice_alerts")
    start_slice_alerts(feed_stream(spark, folder), f"{base}/checkpoint", f"{base}/alerts")
    return read_alerts(spark, f"{base}/alerts")
