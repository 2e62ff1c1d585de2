"""Getis-Ord Gi* z-scores with binary weights (Ord and Getis, 1995).

With ``N`` cells, ``W`` cells in a neighbourhood (the cell included) and ``w_sum`` their
total::

    z = (w_sum - mean * W) / sqrt(W * (N - W) * variance / (N - 1))
    p = 2 * (1 - Phi(|z|))

z and p are NULL when ``N < 2``, the variance is 0 or NULL, ``W`` is 0 or ``W = N``.
Three variants differ in which cells exist and which variance is used:

* :func:`gi_star` scores occupied cells only; empty cells do not exist.
* :func:`gi_star_dense` scores a whole bounded raster where empty cells count as 0.
* :func:`gi_star_sites` scores real-valued sites with caller-supplied neighbour lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.functions.normal import two_sided_p
from hotcube.operators.cube import population_moments, sample_moments
from hotcube.operators.neighbours import clipped_bounds, neighbourhood_sums

SAMPLE = "sample"
POPULATION = "population"


def z_score(w_len: Column, w_sum: Column, n_cells: Column, mean: Column, variance: Column) -> Column:
    """The Gi* z-score; NULL where it is undefined."""
    w = w_len.cast("double")
    n = n_cells.cast("double")
    defined = (
        (n_cells >= 2) & variance.isNotNull() & (variance > 0)
        & (w_len > 0) & (w_len != n_cells)
    )
    numerator = w_sum.cast("double") - mean * w
    denominator = F.sqrt(w * (n - w) * variance / (n - F.lit(1.0)))
    return F.when(defined, F.try_divide(numerator, denominator))


def with_p(scored: DataFrame, z: str = "z") -> DataFrame:
    """Add the two-sided ``p`` of ``z``, computed once per row.

    ``p`` comes out of a one-row generator, so later filters on it (or on its rounded
    value) read the column instead of repeating the long tail expression.
    """
    return scored.select("*", F.inline(F.array(F.struct(two_sided_p(F.col(z)).alias("p")))))


def with_row(df: DataFrame, row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame (global moments, totals) to every row of ``df``.

    ``row`` is a global aggregate, so it has exactly one row whatever the input size; it
    is broadcast and attached without a key.  This keeps the aggregate inside the same
    plan as ``df``, so Spark reuses the shuffle they share (a scalar subquery is planned
    apart and would read the input a second time).
    """
    return df.crossJoin(F.broadcast(row))


def _attach(scores: DataFrame, moments: DataFrame, by: tuple[str, ...]) -> DataFrame:
    if by:
        return scores.join(F.broadcast(moments), list(by), "inner")  # one row per group
    return with_row(scores, moments)


def gi_star(cube: DataFrame, variance: str = SAMPLE, by: tuple[str, ...] = (), value: str = "n") -> DataFrame:
    """Score every occupied cell of ``cube(x, y, t, n)`` by its count, or by the column named ``value``.

    ``variance`` is ``'sample'`` (divisor ``N - 1``, as the hot-spot job uses) or
    ``'population'`` (``sum(n^2) / N - mean^2``).  Rows with a NULL key count in the
    moments but are never scored and are nobody's neighbour.  ``by`` scores independent
    cubes side by side, each with its own moments.

    Returns ``by..., x, y, t, n, w_len, w_sum, w_sum_sq, z, p`` (``value`` in place of ``n``).
    """
    if variance == SAMPLE:
        moments = sample_moments(cube, value, by)
    elif variance == POPULATION:
        moments = population_moments(cube, value, by=by).select(*by, "n_cells", "mean", "variance")
    else:
        raise ValueError(f"variance must be 'sample' or 'population', got {variance!r}")
    sums = neighbourhood_sums(cube, value, by=by)
    scored = _attach(sums, moments, by).withColumn(
        "z", z_score(F.col("w_len"), F.col("w_sum"), F.col("n_cells"), F.col("mean"), F.col("variance"))
    )
    return with_p(scored.select(*by, "x", "y", "t", value, "w_len", "w_sum", "w_sum_sq", "z"))


def domain_cells(spark, max_x: int, max_y: int, max_t: int) -> DataFrame:
    """Every cell ``(x, y, t)`` of the box ``0..max`` on each axis, generated in parallel."""
    nx, ny, nt = max_x + 1, max_y + 1, max_t + 1
    if min(nx, ny, nt) <= 0:
        return spark.range(0).select(*(F.lit(0).cast("bigint").alias(c) for c in ("x", "y", "t")))
    ids = spark.range(nx * ny * nt)
    return ids.select(
        (F.col("id") % nx).alias("x"),
        ((F.col("id") / nx).cast("bigint") % ny).alias("y"),
        (F.col("id") / (nx * ny)).cast("bigint").alias("t"),
    )


def inside_extent(max_x: int, max_y: int, max_t: int) -> Column:
    return (
        F.col("x").between(0, max_x) & F.col("y").between(0, max_y) & F.col("t").between(0, max_t)
    )


def gi_star_dense(spark, cube: DataFrame, max_x: int, max_y: int, max_t: int) -> DataFrame:
    """Score every cell of the raster ``0..max`` on each axis; empty cells count as 0.

    ``N`` is the raster size, the mean and population variance come from sums over
    the occupied cells (zeros add nothing), and ``W`` is the clipped neighbourhood
    volume.  Cells of ``cube`` outside the raster are ignored.

    Returns ``x, y, t, n, w_len, w_sum, z, p``, one row per raster cell.
    """
    inside = cube.filter(inside_extent(max_x, max_y, max_t))
    n_domain = (max_x + 1) * (max_y + 1) * (max_t + 1)
    sums = neighbourhood_sums(inside, keep_empty=True).filter(inside_extent(max_x, max_y, max_t))
    domain = domain_cells(spark, max_x, max_y, max_t)
    cells = domain.join(sums.select("x", "y", "t", "n", "w_sum"), ["x", "y", "t"], "left")
    cells = clipped_bounds(cells, max_x, max_y, max_t)
    moments = _dense_moments(inside, n_domain)
    scored = with_row(cells, moments).select(
        "x", "y", "t",
        F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("n"),
        "w_len",
        F.coalesce(F.col("w_sum"), F.lit(0).cast("bigint")).alias("w_sum"),
        "n_cells", "mean", "variance",
    )
    scored = scored.withColumn(
        "z", z_score(F.col("w_len"), F.col("w_sum"), F.col("n_cells"), F.col("mean"), F.col("variance"))
    )
    return with_p(scored.select("x", "y", "t", "n", "w_len", "w_sum", "z"))


def _dense_moments(inside: DataFrame, n_domain: int, by: tuple[str, ...] = ()) -> DataFrame:
    totals = population_moments(inside, by=by)
    n = F.lit(float(n_domain))
    mean = F.col("total").cast("double") / n
    return totals.select(
        *by,
        F.lit(int(n_domain)).cast("bigint").alias("n_cells"),
        mean.alias("mean"),
        (F.col("sum_sq").cast("double") / n - mean * mean).alias("variance"),
    )


def gi_star_sites(sites: DataFrame, edges: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Gi* for real-valued ``sites(id, value)`` with caller-supplied ``edges(id, neighbour_id)``.

    Only edges of sites are scored.  Neighbours are the distinct ``neighbour_id`` of a
    site's edges that are sites; a site counts itself only when a self edge exists.  ``N``, the mean and the population
    variance are over all sites.  ``by`` names edge columns (a distance band, say) that
    hold independent neighbour lists.

    Returns ``by..., id, w_len, w_sum, z`` for every ``(by, id)`` that has an edge.
    """
    # Exactly 0 when all values are equal, which a difference of sums is not.
    moments = sites.filter("value IS NOT NULL").agg(
        F.count("value").alias("n_cells"), F.avg("value").alias("mean"), F.var_pop("value").alias("variance")
    )
    links = edges.select(*by, "id", "neighbour_id").distinct().join(sites.select("id"), "id", "left_semi")
    valued = sites.select(F.col("id").alias("neighbour_id"), F.col("value").alias("nb_value"))
    joined = links.join(valued, "neighbour_id", "left")
    sums = joined.groupBy(*by, "id").agg(
        F.count("nb_value").alias("w_len"),
        F.sum("nb_value").alias("w_sum"),
    )
    scored = with_row(sums, moments)
    z = z_score(F.col("w_len"), F.coalesce(F.col("w_sum"), F.lit(0.0)), F.col("n_cells"), F.col("mean"), F.col("variance"))
    return scored.select(*by, "id", "w_len", "w_sum", z.alias("z"))


def far_volume_classes(max_x: int, max_y: int, max_t: int) -> dict[int, int]:
    """Neighbourhood volumes that occur in the raster, with how many cells have each."""
    def spans(m: int) -> dict[int, int]:
        counts: dict[int, int] = {}
        for i in ((0, m) if m >= 1 else (0,)):
            span = min(i + 1, m) - max(i - 1, 0) + 1
            counts[span] = counts.get(span, 0) + 1
        if m >= 2:
            counts[3] = counts.get(3, 0) + (m - 1)
        return counts

    volumes: dict[int, int] = {}
    for sx, cx in spans(max_x).items():
        for sy, cy in spans(max_y).items():
            for st, ct in spans(max_t).items():
                volumes[sx * sy * st] = volumes.get(sx * sy * st, 0) + cx * cy * ct
    return volumes
