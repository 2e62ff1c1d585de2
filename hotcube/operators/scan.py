"""Space-time scan statistic: cylinders with far more events than usual (Kulldorff, 2001).

A cylinder covers the places within ``r`` cells of a centre during some consecutive slices.  Its expected
count assumes that a place's share of all events is the same in every slice.  The log-likelihood ratio
tells how much better an own rate inside explains the counts.

No cylinder is ever listed place by place: each cell sends its count once to the centres around it, which
add it up per radius, and running sums over the slices give all lengths.  A best cylinder never begins or
ends with a slice that is empty inside, as leaving it out lowers the expected count or the length.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotcube.sources.workspace import fresh_path

MAX_RADIUS = 5
MAX_SLICES = 7
# A cylinder is an event if its ratio exceeds ln(EVIDENCE * number of cylinders): few are expected by chance.
EVIDENCE = 20


def _offsets(radius: int) -> list[tuple[int, int, int]]:
    """``dx, dy`` of all places within ``radius``, with the smallest whole radius that covers each."""
    span = range(-radius, radius + 1)
    return [(dx, dy, math.isqrt(max(dx * dx + dy * dy - 1, 0)) + (dx != 0 or dy != 0))
            for dx in span for dy in span if dx * dx + dy * dy <= radius * radius]


def _around(rows: DataFrame, *keep: str) -> DataFrame:
    """Each row sent to the centres ``(x, y)`` within ``MAX_RADIUS``, with the radius ``reach`` that covers it."""
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(r).alias("r")) for dx, dy, r in _offsets(MAX_RADIUS)])
    return rows.select("x", "y", *keep, F.explode(offsets).alias("o")).select(
        (F.col("x") + F.col("o.dx")).alias("x"), (F.col("y") + F.col("o.dy")).alias("y"), F.col("o.r").alias("reach"), *keep
    )


def best_cylinders(cube: DataFrame, n_slices: int) -> DataFrame:
    """Per place with events its cylinder of largest ratio, if that is an event.

    ``cube`` has ``x, y, t, n``; slices outside ``0..n_slices - 1`` are ignored.  Returns
    ``x, y, r, t_start, t_end, observed, expected, llr``; ties go to the smallest radius, the fewest slices,
    the earliest start.
    """
    kept = cube.filter(F.col("t").between(0, n_slices - 1))
    per_slice = np.zeros(n_slices + 1)
    for row in kept.groupBy("t").agg(F.sum("n").alias("n")).collect():  # one number per slice
        per_slice[row["t"] + 1] = row["n"]
    before, total = F.lit(np.cumsum(per_slice)), F.lit(float(per_slice.sum()))
    centres = kept.select("x", "y").distinct()
    n_cylinders = centres.count() * (MAX_RADIUS + 1) * sum(max(n_slices - k, 0) for k in range(MAX_SLICES))
    least = math.log(EVIDENCE * max(n_cylinders, 1))

    radii = range(MAX_RADIUS + 1)
    sums = _around(kept, "t", "n").groupBy("x", "y", "t").agg(
        *[F.sum(F.when(F.col("reach") <= r, F.col("n"))).alias(f"n{r}") for r in radii]
    ).join(centres, ["x", "y"])
    discs = sums.select("x", "y", "t", F.explode(F.array(*[F.struct(F.lit(r).alias("r"), F.col(f"n{r}").alias("n")) for r in radii])).alias("d"))
    discs = discs.select("x", "y", "t", "d.*").filter("n IS NOT NULL")
    disc = Window.partitionBy("x", "y", "r")
    lengths = []
    for k in range(MAX_SLICES):
        last = disc.orderBy("t").rangeBetween(-k, 0)
        lengths.append(F.struct((F.col("t") - k).alias("t_start"), F.sum("n").over(last).alias("observed"), F.min("t").over(last).alias("first")))
    ending = discs.select("x", "y", "r", F.col("t").alias("t_end"), F.sum("n").over(disc).alias("always"), F.array(*lengths).alias("c"))
    cylinders = ending.select("x", "y", "r", "t_end", "always", F.inline("c")).filter("first = t_start")
    in_slices = F.get(before, (F.col("t_end") + 1).cast("int")) - F.get(before, F.col("t_start").cast("int"))
    rated = cylinders.withColumn("expected", F.col("always") * in_slices / total).filter("observed > expected")
    seen, usual = F.col("observed").cast("double"), F.col("expected")
    # Nothing outside: the second term tends to 0.
    outside = F.when(seen < total, (total - seen) * F.ln((total - seen) / (total - usual))).otherwise(0.0)
    events = rated.withColumn("llr", seen * F.ln(seen / usual) + outside).filter(F.col("llr") >= least)
    order = F.struct((-F.col("llr")).alias("rank"), "r", (F.col("t_end") - F.col("t_start")).alias("length"), "t_start", "t_end", "observed", "expected", "llr")
    return events.groupBy("x", "y").agg(F.min(order).alias("b")).select(
        "x", "y", F.col("b.r").cast("bigint").alias("r"), "b.t_start", "b.t_end", "b.observed", "b.expected", "b.llr"
    )


def without_overlaps(events: DataFrame) -> DataFrame:
    """``events`` in the order of their ratio, without those that share a place and slice with an earlier one that stays.

    All events that are the first in each of their cells stay at once, and those that they touch go; what is left
    is judged again.  The result is that of going through the events one by one.
    """
    spark, path = events.sparkSession, fresh_path(events.sparkSession, "events")
    events.write.parquet(f"{path}/left/0")
    schema, step = events.schema, 0
    rank = F.struct((-F.col("llr")).alias("llr"), F.col("cy").alias("y"), F.col("cx").alias("x"))
    while True:
        left = spark.read.schema(schema).parquet(f"{path}/left/{step}")
        if left.isEmpty():
            break
        cells = _around(left.withColumns({"cx": F.col("x"), "cy": F.col("y")}), "cx", "cy", "llr", "r", "t_start", "t_end").filter("reach <= r")
        cells = cells.select("x", "y", F.explode(F.sequence("t_start", "t_end")).alias("t"), rank.alias("event"))
        first = Window.partitionBy("x", "y", "t")
        ranked = cells.select("x", "y", "t", "event", (F.min("event").over(first) == F.col("event")).alias("is_first"))
        stays = ranked.groupBy("event").agg(F.min("is_first").alias("stays"))
        marked = ranked.join(stays, "event").select("event", "stays", F.max("stays").over(first).alias("touched"))
        verdict = marked.groupBy("event").agg(F.max("stays").alias("stays"), F.max("touched").alias("touched")).select(
            F.col("event.x").alias("x"), F.col("event.y").alias("y"), "stays", "touched"
        )
        judged = left.join(verdict, ["x", "y"]).persist()
        judged.filter("stays").select(left.columns).write.parquet(f"{path}/kept/step={step}")
        step += 1
        judged.filter("NOT touched").select(left.columns).write.parquet(f"{path}/left/{step}")
        judged.unpersist()
    if not step:
        return events.limit(0)
    kept = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(f"{path}/kept")
    return kept.orderBy(F.desc("llr"), "y", "x")
