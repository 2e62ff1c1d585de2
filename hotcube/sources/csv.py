"""Trip CSV files in, result CSV files out.

A directory of delivered files may hold files whose columns differ in order and number.
Spark's CSV reader merges files by position, so a directory read here takes each file's
own header: the first line of every file becomes a row of a small table, and each data row
picks its fields by the positions that its own file's header gives.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.specs import DROPOFF_COLUMNS

# Header names of a trip CSV file, in the usual order.
TRIP_CSV_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "pickup_longitude", "pickup_latitude", "RateCodeID", "store_and_fwd_flag", "dropoff_longitude",
    "dropoff_latitude", "payment_type", "fare_amount", "tip_amount", "total_amount",
)

RESULT_SCHEMA = "cell_x bigint, cell_y bigint, time_step bigint, zscore double, pvalue double"

# Reader options: fields exactly as written (no trimming), doubled quotes as escapes.
_TEXT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def _positional_schema(width: int) -> str:
    return ", ".join(f"_c{i} string" for i in range(width))


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """One CSV file (or a directory of files sharing one header layout) with every column as text."""
    return spark.read.options(**_TEXT_OPTIONS).csv(path, header=True, inferSchema=False)


# First lines read at the same time.
_HEADER_READERS = 32


def first_lines(spark: SparkSession, paths: str | list[str]) -> list[tuple[str, str]]:
    """``file_path`` and first line of every non-empty ``*.csv`` file; no more than a buffer of each is read."""
    # Without its content column, this source only lists files.
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(paths)
    names = [r.file_path for r in listed.select("_metadata.file_path").collect()]
    jvm, settings = spark._jvm, spark._jsparkSession.sessionState().newHadoopConf()

    def first_line(name: str) -> str | None:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        stream = path.getFileSystem(settings).open(path)
        try:
            return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
        finally:
            stream.close()

    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        return [(name, line) for name, line in zip(names, pool.map(first_line, names)) if line is not None]


def _file_headers(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``file_path``, ``header`` (the fields of the file's first line) and ``width``, the most fields of any."""
    lines = first_lines(spark, paths)
    # Commas inside quotes only make this larger than needed.
    width = max((line.count(",") + 1 for _, line in lines), default=1)
    first = spark.createDataFrame(lines, "file_path string, line string")
    parsed = F.from_csv("line", _positional_schema(width), {"escape": '"'})
    fields = first.select("file_path", parsed.alias("f")).select("file_path", F.array("f.*").alias("header"))
    return fields.withColumn("width", F.lit(width))


def read_by_header(
    spark: SparkSession, paths: str | list[str], columns: tuple[str, ...] = TRIP_CSV_COLUMNS,
    required: tuple[str, ...] = DROPOFF_COLUMNS,
) -> DataFrame:
    """The named columns of every ``*.csv`` file in ``paths``, as text, and ``file_name``.

    Names match whatever their case and the white space around them.  A column that a file
    lacks is NULL, columns not asked for are left out, and a repeated header line is no data.
    A file without a ``required`` column raises ``ValueError``.
    """
    headers = _file_headers(spark, paths)
    names = F.transform("header", lambda name: F.lower(F.trim(name)))
    # Found once for each file, not for each line.
    headers = headers.select(
        "*", F.regexp_extract("file_path", r"([^/]+)$", 1).alias("file_name"),
        *[F.array_position(names, c.lower()).alias(f"at_{c}") for c in columns],
    )
    for column in required:
        lacking = headers.filter(F.coalesce(F.col(f"at_{column}"), F.lit(0)) == 0).select("file_path").first()
        if lacking:
            raise ValueError(f"{lacking.file_path} has no column {column}")
    first = headers.select("width").first()
    fields = F.array(*[F.col(f"_c{i}") for i in range(first.width if first else 1)])
    data = (
        spark.read.options(**_TEXT_OPTIONS)
        .option("pathGlobFilter", "*.csv")
        .schema(_positional_schema(first.width if first else 1))
        .csv(paths, header=False)
        .select(fields.alias("fields"), F.col("_metadata.file_path").alias("file_path"))
    )
    rows = data.join(headers, "file_path").filter(~F.col("fields").eqNullSafe(F.col("header")))
    return rows.select(
        *[F.when(F.col(f"at_{c}") > 0, F.get("fields", F.col(f"at_{c}").cast("int") - 1)).alias(c) for c in columns],
        "file_name",
    )


def csv_directory_scan(
    spark: SparkSession, directory: str, columns: tuple[str, ...] = TRIP_CSV_COLUMNS,
    required: tuple[str, ...] = DROPOFF_COLUMNS,
) -> DataFrame:
    """Every ``*.csv`` file directly in ``directory`` as one table, each read by its own header.

    Other files (``.txt`` and the like) and subdirectories are ignored, and repeated lines are
    kept.  See :func:`read_by_header` for how columns are found.
    """
    return read_by_header(spark, directory, columns, required)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV parts with a header line.  ``mode`` must be ``'overwrite'`` to replace an existing directory.

    Part files are numbered in partition order, so a globally sorted DataFrame reads
    back in order when the parts are taken in file-name order.  Doubles are written in
    their shortest round-trip form.
    """
    df.write.mode(mode).options(escape='"').csv(path, header=True)


def read_result_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read result CSV parts back with the result schema."""
    return spark.read.schema(RESULT_SCHEMA).csv(path, header=True)
