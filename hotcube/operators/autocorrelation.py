"""Moran's I: how strongly the values of touching cells resemble each other (Moran, 1950)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcube.operators.cube import sample_moments
from hotcube.operators.neighbours import neighbourhood_sums


def morans_i(cube: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Per cube of ``(by..., x, y, t, n)``: ``occupied_cells, links, moran_i, expected, z``.

    Different occupied cells are linked when they are at most one step apart on each axis; each
    pair counts in both directions.  ``expected`` and ``z`` are those of counts dealt to the
    cells at random (the normal approximation).  A value that is not defined is NULL: ``expected``
    below two cells, ``moran_i`` and ``z`` without links or when all counts are equal.

    The products over links need no list of them: a cell's product with all its neighbours is its
    own deviation times the sum of theirs, which the neighbourhood sums give.
    """
    means = sample_moments(cube, by=by).select(*by, "mean")
    cells = neighbourhood_sums(cube, by=by).join(means, list(by))
    touching = (F.col("w_len") - 1).cast("double")
    own = F.col("n") - F.col("mean")
    others = F.col("w_sum") - F.col("n") - touching * F.col("mean")
    sums = cells.groupBy(*by).agg(
        F.count(F.lit(1)).alias("occupied_cells"),
        F.sum(F.col("w_len") - 1).alias("links"),
        F.sum(touching * touching).alias("links_squared"),
        F.sum(own * others).alias("products"),
        F.sum(own * own).alias("squares"),
        (F.min("n") < F.max("n")).alias("varied"),
    )
    n, links = F.col("occupied_cells").cast("double"), F.col("links").cast("double")
    expected = F.when(n >= 2, F.lit(-1.0) / F.nullif(n - 1, F.lit(0.0)))
    moran = F.when(F.col("varied") & (links > 0), F.try_divide(n, links) * F.try_divide(F.col("products"), F.col("squares")))
    variance = F.try_divide(
        2 * n * n * links - 4 * n * F.col("links_squared") + 3 * links * links, (n * n - 1) * links * links
    ) - F.col("expected") * F.col("expected")
    scored = sums.withColumns({"expected": expected, "moran_i": moran}).withColumn("spread", variance)
    z = F.when(F.col("spread") > 0, F.try_divide(F.col("moran_i") - F.col("expected"), F.sqrt("spread")))
    return scored.select(*by, "occupied_cells", "links", "moran_i", "expected", z.alias("z"))
