"""Shaping scored cells into the published result layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def format_result(scored: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename ``x, y, t`` and round z and p half-up to 4 decimals.

    ``round`` (not ``bround``) rounds the shortest decimal form of the double half-up.
    ``keep`` names extra columns to carry along, placed first.
    """
    return scored.select(
        *keep,
        F.col("x").alias("cell_x"),
        F.col("y").alias("cell_y"),
        F.col("t").alias("time_step"),
        F.round(F.col("z"), 4).alias("zscore"),
        F.round(F.col("p"), 4).alias("pvalue"),
    )


def significance_filter(result: DataFrame, alpha=0.05, drop_zero_p: bool = True) -> DataFrame:
    """Keep cells with a score and ``pvalue <= alpha`` on the rounded p.

    Hot and cold cells both pass.  With ``drop_zero_p`` (the default of the hot-spot
    job) cells whose p rounds to 0 are dropped too; those are the strongest cells,
    about ``|z| > 4.0556``.  ``alpha`` may be a column (per-run levels).
    """
    a = alpha if not isinstance(alpha, (int, float)) else F.lit(float(alpha))
    keep = F.col("zscore").isNotNull() & F.col("pvalue").isNotNull() & (F.col("pvalue") <= a)
    if drop_zero_p:
        keep = keep & (F.col("pvalue") > 0)
    return result.filter(keep)


def sort_by_zscore(result: DataFrame, descending: bool = True, by: tuple[str, ...] = ()) -> DataFrame:
    """Global order on rounded z (descending by default), ties by cell and slice ascending."""
    z = F.col("zscore").desc() if descending else F.col("zscore").asc()
    return result.orderBy(*[F.col(c).asc() for c in by], z, "cell_x", "cell_y", "time_step")


def gathered(result: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The kept rows of a result, shuffled by ``keys`` (a row's key) before a global order.

    Spark runs the input of a global order twice, first to find ranges for its tasks.  With this
    shuffle in between, only the kept rows are read twice, and cells are scored once.
    """
    return result.repartition(*keys)


def top_k(result: DataFrame, k: int = 50) -> DataFrame:
    """The first ``k`` rows of the z order, with their 1-based ``rank``.

    ``orderBy(...).limit(k)`` is planned as a top-k per partition followed by one merge
    of at most ``k`` rows per partition, so nothing large reaches a single task.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    first = sort_by_zscore(result).limit(k)
    # The window runs over at most k rows, after the limit.
    order = Window.orderBy(F.col("zscore").desc(), "cell_x", "cell_y", "time_step")
    return first.withColumn("rank", F.row_number().over(order).cast("int"))
