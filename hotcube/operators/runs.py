"""Run settings: validation, and binning lines under many settings at once.

A settings table holds one row per run (box, cell size, time step, origin, end,
significance level).  Validation is a column expression, so bad rows are reported
instead of failing the job.  Valid settings are few; they are read once on the
driver and turned into one literal array, so binning under every run is one
``explode`` over the lines rather than a join.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.functions.binning import axis_index_unchecked, in_range, slice_of_millis, trunc_div
from hotcube.functions.parse import parse_utc_timestamp
from hotcube.specs import GridSpec, TimeSpec

log = logging.getLogger(__name__)


def validation_reason() -> Column:
    """The first failing check of a settings row, or NULL when the run is valid."""
    cell, step = F.col("cell_size_deg"), F.col("step_ms")
    bounds = [F.col(c) for c in ("lat_min", "lat_max", "lon_min", "lon_max")]
    origin = parse_utc_timestamp(F.col("time_origin"))
    end = parse_utc_timestamp(F.col("time_end"))
    unknown = reduce(or_, [b.isNull() | F.isnan(b) for b in bounds])
    return (
        F.when(cell.isNull() | F.isnan(cell) | (cell <= 0), F.lit("cell_size"))
        .when(step.isNull() | (step <= 0), F.lit("step"))
        .when(unknown | (bounds[0] >= bounds[1]) | (bounds[2] >= bounds[3]), F.lit("box"))
        .when(origin.isNull() | end.isNull() | (end < origin), F.lit("time"))
    )


def with_run_extent(runs: DataFrame) -> DataFrame:
    """Add ``reason``, ``valid``, ``origin_ms``, ``end_ms`` and the axis sizes ``n_y, n_x, n_t``."""
    checked = runs.withColumn("reason", validation_reason()).withColumn("valid", F.col("reason").isNull())
    ok = F.col("valid")
    origin_ms = F.unix_millis(parse_utc_timestamp(F.col("time_origin")))
    end_ms = F.unix_millis(parse_utc_timestamp(F.col("time_end")))
    cell = F.col("cell_size_deg")
    return checked.withColumns({
        "origin_ms": F.when(ok, origin_ms),
        "end_ms": F.when(ok, end_ms),
        "n_y": F.when(ok, F.floor(F.abs(F.col("lat_min") - F.col("lat_max")) / cell).cast("bigint") + 1),
        "n_x": F.when(ok, F.floor(F.abs(F.col("lon_min") - F.col("lon_max")) / cell).cast("bigint") + 1),
        "n_t": F.when(ok, trunc_div(end_ms - origin_ms, F.col("step_ms")) + 1),
    })


def valid_settings(runs: DataFrame) -> DataFrame:
    """The valid settings rows with their sizes (see :func:`with_run_extent`)."""
    return with_run_extent(runs).filter("valid")


# Numbers made from one row at a time.
_RANGE_STEP = 10_000


def counted_out(rows: DataFrame, size: str, name: str, keys: tuple[str, ...]) -> DataFrame:
    """Each row repeated for ``name`` = 0, 1, ... up to below its ``size`` (a column).

    Ranges are cut into pieces, which are dealt out by ``keys`` before they are filled, so that a
    few rows with large sizes still occupy all tasks.
    """
    spark = rows.sparkSession
    last = F.col(size) - 1
    starts = F.when(last >= 0, F.sequence(F.lit(0).cast("bigint"), last, F.lit(_RANGE_STEP).cast("bigint")))
    pieces = rows.select("*", F.explode(starts).alias("_from"))
    spread = pieces.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys, "_from")
    numbers = F.sequence(F.col("_from"), F.least(F.col("_from") + (_RANGE_STEP - 1), last))
    return spread.select(*rows.columns, F.explode(numbers).alias(name))


@dataclass(frozen=True)
class RunSpec:
    """One valid run: its id, grid, time axis and significance level."""

    run_id: int
    label: str
    grid: GridSpec
    time: TimeSpec
    alpha: float

    @property
    def extent(self) -> tuple[int, int, int]:
        return self.grid.max_x, self.grid.max_y, self.time.max_t


def valid_runs(runs: DataFrame) -> list[RunSpec]:
    """The valid settings as specs, in ``run_id`` order (a settings table is small).

    Rejected settings are logged as warnings with their reason.
    """
    rows = (
        with_run_extent(runs)
        .select("reason", "run_id", "label", "lat_min", "lat_max", "lon_min", "lon_max", "cell_size_deg",
                "step_ms", "origin_ms", "end_ms", "alpha")
        .orderBy("run_id")
        .collect()
    )
    for r in rows:
        if r.reason:
            log.warning("run %s is left out: invalid %s", r.run_id, r.reason)
    return [
        RunSpec(
            int(r.run_id), r.label,
            GridSpec(r.lat_min, r.lat_max, r.lon_min, r.lon_max, r.cell_size_deg),
            TimeSpec(int(r.origin_ms), int(r.step_ms), int(r.end_ms)),
            float(r.alpha),
        )
        for r in rows if not r.reason
    ]


_RUN_FIELDS = (
    "run_id bigint, lat_min double, lat_max double, lon_min double, lon_max double, cell double, "
    "origin_ms bigint, step_ms bigint"
)


def _run_array(runs: list[RunSpec]) -> Column:
    """All runs as one constant array, whatever their number."""
    rows = [
        dict(
            run_id=r.run_id, lat_min=float(r.grid.lat_min), lat_max=float(r.grid.lat_max),
            lon_min=float(r.grid.lon_min), lon_max=float(r.grid.lon_max), cell=float(r.grid.cell_size),
            origin_ms=r.time.origin_ms, step_ms=r.time.step_ms,
        )
        for r in runs
    ]
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{_RUN_FIELDS.replace(' bigint', ':bigint').replace(' double', ':double')}>>")


def bin_points_per_run(points: DataFrame, runs: list[RunSpec], keep: tuple[str, ...] = ()) -> DataFrame:
    """Usable points binned under every run: ``keep..., run_id, x, y, t``.

    Each point is repeated once per run by exploding a literal array of the settings;
    the box test and the cell arithmetic then read the run's values from that row.
    """
    if not runs:
        empty = [F.lit(None).cast("bigint").alias(c) for c in ("run_id", "x", "y", "t")]
        return points.select(*keep, *empty).limit(0)
    expanded = points.filter(
        F.col("ts").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    ).select(*keep, "ts", "lat", "lon", F.explode(_run_array(runs)).alias("r"))

    def r(name: str) -> Column:
        return F.col("r." + name)

    inside = in_range(F.col("lat"), r("lat_min"), r("lat_max")) & in_range(F.col("lon"), r("lon_min"), r("lon_max"))
    return expanded.filter(inside).select(
        *keep,
        r("run_id").alias("run_id"),
        axis_index_unchecked(F.col("lon"), r("lon_min"), r("cell")).alias("x"),
        axis_index_unchecked(F.col("lat"), r("lat_min"), r("cell")).alias("y"),
        slice_of_millis(F.unix_millis(F.col("ts")), r("origin_ms"), r("step_ms")).alias("t"),
    )


def alpha_of_runs(runs: list[RunSpec]) -> Column:
    """The significance level of the row's ``run_id``, as a literal lookup."""
    levels = json.dumps({str(run.run_id): float(run.alpha) for run in runs})
    return F.element_at(F.from_json(F.lit(levels), "map<string,double>"), F.col("run_id").cast("string"))
