"""Next-slice drop-off counts per cell, learnt from earlier slices and neighbouring cells.

A cell ``(x, y, t)`` of the district run is an example when it, one of its eight spatial
neighbours or the same place in the previous slice has a count: those three counts
predict its count in the next slice (0 when empty).  All features and the label come
from one scatter of the cube (each cell sends its count to the keys that need it) and
one group-by, with no self-joins.

The model is ordinary least squares fitted from the normal equations: the sums
``X'X`` and ``X'y`` are one distributed aggregate over the examples whose next slice is
in the earlier 80% of the axis, and only that 4 x 4 system is solved on the driver.
The newest slice with counts has no next one yet; its examples are the forecast proper.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.operators.cube import space_time_cube
from hotcube.operators.gistar import inside_extent
from hotcube.operators.points import parse_points
from hotcube.operators.runs import bin_points_per_run, valid_runs
from hotcube.sources.tables import grid_runs, trip_records

FEATURES = ("n", "neighbours", "previous")
FORECAST_RUN = 104
TRAIN_SHARE = 0.8


def _roles():
    # (dx, dy, dt, role): where a cell's count is needed, and as what.
    out = [(0, 0, 0, "self"), (0, 0, 1, "previous"), (0, 0, -1, "next")]
    out += [(dx, dy, 0, "neighbours") for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx, dy) != (0, 0)]
    return out


def forecast_examples(cube: DataFrame) -> DataFrame:
    """``x, y, t, n, neighbours, previous, next_n`` for every cell of ``cube(x, y, t, n)`` with a count to learn from."""
    roles = F.explode(F.array(*[
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dt).alias("dt"), F.lit(r).alias("role"))
        for dx, dy, dt, r in _roles()
    ])).alias("o")
    sent = cube.select("x", "y", "t", "n", roles).select(
        (F.col("x") + F.col("o.dx")).alias("x"),
        (F.col("y") + F.col("o.dy")).alias("y"),
        (F.col("t") + F.col("o.dt")).alias("t"),
        F.col("o.role").alias("role"), "n",
    )

    def total(role: str):
        return F.coalesce(F.sum(F.when(F.col("role") == role, F.col("n"))), F.lit(0).cast("bigint"))

    got = sent.groupBy("x", "y", "t").agg(
        total("self").alias("n"),
        total("neighbours").alias("neighbours"),
        total("previous").alias("previous"),
        total("next").alias("next_n"),
    )
    return got.filter("n + neighbours + previous > 0")


def fit_least_squares(train: DataFrame, features=FEATURES, label: str = "next_n") -> np.ndarray:
    """Coefficients ``[intercept, *features]`` from one aggregate of ``X'X`` and ``X'y``."""
    cols = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    sums = [F.sum(a * b).alias(f"xx_{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    sums += [F.sum(a * y).alias(f"xy_{i}") for i, a in enumerate(cols)]
    row = train.agg(*sums).first()
    k = len(cols)
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        xty[i] = row[f"xy_{i}"] or 0.0
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    return np.linalg.lstsq(xtx, xty, rcond=None)[0]


def forecast_cells(
    cube: DataFrame, max_x: int, max_y: int, max_t: int, train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Fit on the earlier slices and predict the next count of every example.

    ``split`` is ``train``, ``test`` or, for the newest slice with counts up to ``max_t``,
    ``future``, where ``next_n`` is NULL.
    """
    # Written once: the newest slice, the fit and the predictions all read the counts.
    cube = cube.filter(inside_extent(max_x, max_y, max_t)).checkpoint()
    last_t = cube.agg(F.max("t")).first()[0] or 0
    examples = forecast_examples(cube).filter(inside_extent(max_x, max_y, last_t))
    split_t = int(last_t * train_share)
    coef = fit_least_squares(examples.filter(F.col("t") + 1 < split_t))
    predicted = F.lit(float(coef[0]))
    for c, f in zip(coef[1:], FEATURES):
        predicted = predicted + F.lit(float(c)) * F.col(f).cast("double")
    return examples.select(
        "x", "y", "t", "n", "neighbours", "previous",
        F.greatest(predicted, F.lit(0.0)).alias("predicted_next"),
        F.when(F.col("t") < last_t, F.col("next_n")).alias("next_n"),
        F.when(F.col("t") == last_t, "future").when(F.col("t") + 1 < split_t, "train").otherwise("test").alias("split"),
    )


def cell_count_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-slice count forecasts for the active cells of the district run, up to the slice after the newest one."""
    runs = [r for r in valid_runs(grid_runs(spark, folder)) if r.run_id == FORECAST_RUN]
    if not runs:
        raise ValueError(f"run {FORECAST_RUN} is missing or invalid")
    binned = bin_points_per_run(parse_points(trip_records(spark, folder)), runs).drop("run_id")
    return forecast_cells(space_time_cube(binned), *runs[0].extent)
