"""The space-time cube: one row per occupied cell, and its global moments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def space_time_cube(binned: DataFrame, keys: tuple[str, ...] = ("x", "y", "t")) -> DataFrame:
    """Count rows per cell.  A NULL key forms its own group.

    The count is combined on the map side before the shuffle, so a cell that holds a
    large share of all lines costs one partial row per input partition.
    """
    return binned.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def _grouped(cube: DataFrame, by: tuple[str, ...]):
    return cube.groupBy(*by) if by else cube


def sample_moments(cube: DataFrame, value: str = "n", by: tuple[str, ...] = ()) -> DataFrame:
    """One row (per ``by`` group): ``n_cells``, ``mean`` and the sample variance (divisor ``n_cells - 1``)."""
    v = F.col(value).cast("double")
    return _grouped(cube, by).agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.avg(v).alias("mean"),
        F.var_samp(v).alias("variance"),
    )


def population_moments(
    cube: DataFrame, value: str = "n", integral: bool = True, by: tuple[str, ...] = ()
) -> DataFrame:
    """One row: ``n_cells``, ``total``, ``mean``, ``sum_sq`` and ``variance = sum_sq / N - mean^2``.

    With ``integral`` the total and the sum of squares are exact BIGINT sums.
    """
    v = F.col(value)
    if integral:
        total = F.coalesce(F.sum(v.cast("bigint")), F.lit(0).cast("bigint"))
        sum_sq = F.coalesce(F.sum(v.cast("bigint") * v.cast("bigint")), F.lit(0).cast("bigint"))
    else:
        total = F.sum(v.cast("double"))
        sum_sq = F.sum(v.cast("double") * v.cast("double"))
    agg = _grouped(cube, by).agg(
        F.count(v).alias("n_cells"), total.alias("total"), sum_sq.alias("sum_sq")
    )
    n = F.col("n_cells").cast("double")
    mean = F.when(F.col("n_cells") > 0, F.col("total").cast("double") / n)
    return agg.select(
        *by,
        "n_cells",
        "total",
        mean.alias("mean"),
        "sum_sq",
        F.when(F.col("n_cells") > 0, F.col("sum_sq").cast("double") / n - mean * mean).alias("variance"),
    )
