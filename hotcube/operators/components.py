"""Connected components of touching cells, as distributed DataFrame rounds.

Cells touch when each of x, y and t differs by at most 1 (26 neighbours).  The
components are found with the alternating large-star / small-star rounds of Kiveris
et al. (2014), "Connected Components in MapReduce and Beyond": every round is a
group-by and a join over the edge list, and the number of rounds grows with the
logarithm of the component size, not with its diameter, so a long chain of hot
slices does not need one round per link.  Each round's edges are checkpointed to cut
the lineage.  At convergence every component is a star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.functions.binning import trunc_div
from hotcube.operators.neighbours import OFFSETS


def packed_id(x: str, y: str, t: str, nx: int, ny: int) -> Column:
    """A BIGINT that orders cells by ``(t, y, x)`` for ``0 <= x < nx`` and ``0 <= y < ny``."""
    return (F.col(t) * F.lit(ny) + F.col(y)) * F.lit(nx) + F.col(x)


def unpacked_id(packed: Column, nx: int, ny: int) -> tuple[Column, Column, Column]:
    """``x, y, t`` of a :func:`packed_id`; slices before the origin have a negative ``t``."""
    x = F.pmod(packed, F.lit(nx).cast("bigint"))
    row = trunc_div(packed - x, F.lit(nx))
    y = F.pmod(row, F.lit(ny).cast("bigint"))
    return x, y, trunc_div(row - y, F.lit(ny))


def touching_edges(cells: DataFrame) -> DataFrame:
    """Ordered pairs ``(u, v)`` of distinct touching cells; ``cells`` has ``id, x, y, t``."""
    shifts = F.explode(F.array(*[
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dt).alias("dt"))
        for dx, dy, dt in OFFSETS if (dx, dy, dt) != (0, 0, 0)
    ])).alias("o")
    shifted = cells.select("id", "x", "y", "t", shifts).select(
        F.col("id").alias("u"),
        (F.col("x") + F.col("o.dx")).alias("x"),
        (F.col("y") + F.col("o.dy")).alias("y"),
        (F.col("t") + F.col("o.dt")).alias("t"),
    )
    return shifted.join(cells.select(F.col("id").alias("v"), "x", "y", "t"), ["x", "y", "t"]).select("u", "v")


def _symmetric(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.filter(F.col("u") != F.col("v")).distinct()


def _with_least(edges: DataFrame, least: DataFrame) -> DataFrame:
    """``edges`` joined with ``least``, which has one row per ``u``.

    The centre of a large component has an edge to each of its nodes.  Adaptive execution can
    split such a node only between two plain shuffles, and Spark would keep ``least`` as it was
    grouped; the second key makes it shuffle those few rows once more.
    """
    key = F.xxhash64("u")
    return edges.withColumn("key", key).join(least.withColumn("key", key), ["u", "key"])


def _large_star(edges: DataFrame) -> DataFrame:
    m = edges.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m"))
    moved = _with_least(edges.filter(F.col("v") > F.col("u")), m)
    return _symmetric(moved.select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    lower = edges.filter(F.col("v") < F.col("u"))
    m = lower.groupBy("u").agg(F.min("v").alias("m"))
    moved = _with_least(lower, m).select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = m.select("u", F.col("m").alias("v"))
    return _symmetric(moved.unionByName(centre))


def component_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, label)`` for every node: ``label`` is the smallest id in its component.

    ``nodes`` has ``id``; ``edges`` has ``u, v`` (either direction).
    """
    current = _symmetric(edges).checkpoint()
    size = current.count()
    changed = True
    while changed:
        nxt = _small_star(_large_star(current)).checkpoint()
        nxt_size = nxt.count()
        # Both are sets: equal sizes and one inclusion mean no edge changed.
        changed = nxt_size != size or not nxt.exceptAll(current).isEmpty()
        current, size = nxt, nxt_size
    star = current.groupBy("u").agg(F.min("v").alias("m"))
    return nodes.select("id").join(star, nodes.id == star.u, "left").select(
        "id", F.least(F.col("id"), F.coalesce(F.col("m"), F.col("id"))).alias("label")
    )
