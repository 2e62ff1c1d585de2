"""Neighbourhoods of occupied cells in linear work.

A neighbourhood is the 3 x 3 x 3 block of cells around a cell, the cell included, with
all weights 1.  Spark can only plan the band self-join as a nested loop, so two
linear plans are used instead:

* occupied cells only: the cells around one are 9 runs of up to 3 consecutive slices.  Cells are numbered
  so that a run has consecutive numbers, and a window over the sorted numbers has one range for each run.
* empty cells as well (dense rasters): every cell sends its count to the 27 keys
  around it and the receivers are grouped by key; no key receives more than 27 rows.

Cells are shuffled before they are repeated: bounded blocks of the cube go to one partition each, with
the cells that touch them.  A block has a bounded number of cells whatever the number of
lines behind them, so a busy place causes no skew.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

OFFSETS = tuple(product((-1, 0, 1), repeat=3))

# Blocks of 16 x 16 places and 64 slices: the bits of a cell's index that tell where in its block it is.
_BITS = {"x": 4, "y": 4, "t": 6}
_BLOCK = ("block_x", "block_y", "block_t")


def _offsets_column():
    return F.explode(F.array(*[
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dt).alias("dt"))
        for dx, dy, dt in OFFSETS
    ])).alias("o")


def neighbourhood_sums(
    cube: DataFrame, value: str = "n", keep_empty: bool = False, by: tuple[str, ...] = ()
) -> DataFrame:
    """Per occupied cell: ``w_len`` occupied neighbours (itself included), ``w_sum`` and ``w_sum_sq``.

    Rows with a NULL key take part in nothing.  With ``keep_empty`` the targets that hold
    no cell are returned as well, with ``n`` NULL; they are the empty cells next to an
    occupied one.  ``by`` names columns that split the cube into independent cubes
    (one per run or month, say); neighbours never cross them.
    """
    if not keep_empty:
        return _occupied_sums(cube, value, by)
    v = F.col(value)
    sent = _around(_dealt_to_blocks(cube, value, by, len(OFFSETS)), value, by)
    sums = sent.groupBy(*by, *_BLOCK, "tx", "ty", "tt").agg(
        F.count(F.lit(1)).alias("w_len"),
        F.sum(v).alias("w_sum"),
        F.sum(v * v).alias("w_sum_sq"),
        F.max(F.when(F.col("is_self"), v)).alias(value),
    )
    keyed = F.col("tx").isNotNull() & F.col("ty").isNotNull() & F.col("tt").isNotNull()
    return sums.filter(keyed).select(
        *by, F.col("tx").alias("x"), F.col("ty").alias("y"), F.col("tt").alias("t"),
        value, "w_len", "w_sum", "w_sum_sq",
    )


def _dealt_to_blocks(cube: DataFrame, value: str, by: tuple[str, ...], growth: int) -> DataFrame:
    """Cells with the block they lie in, and again with every other block that they touch.

    A block's cells are in one partition together with all of their neighbours, so the sums need no
    further shuffle.  ``growth`` is how many rows a cell becomes there; there are as many times more
    partitions, so that none has to hold more than usual.
    """
    def touches(axis: str) -> Column:
        cell, step = F.col(axis), F.col(f"o.d{axis}")
        return (step == 0) | (F.shiftright(cell + step, _BITS[axis]) != F.shiftright(cell, _BITS[axis]))

    partitions = growth * int(cube.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        cube.select(*by, "x", "y", "t", value, _offsets_column())
        .filter(touches("x") & touches("y") & touches("t"))
        .select(*by, "x", "y", "t", value, *[
            F.shiftright(F.col(axis) + F.col(f"o.d{axis}"), bits).alias(name) for name, (axis, bits) in zip(_BLOCK, _BITS.items())
        ])
        .repartition(partitions, *by, *_BLOCK)
    )


def _around(dealt: DataFrame, value: str, by: tuple[str, ...]) -> DataFrame:
    """Each cell repeated for the 27 keys ``(tx, ty, tt)`` around it, as far as they lie in the row's block."""
    # Comparing with <=> keeps NULL keys: a filter that drops them would be pushed below the
    # cube's aggregate and stop Spark from reusing its shuffle.
    def inside(axis: str, name: str) -> Column:
        return F.shiftright(F.col(f"t{axis}"), _BITS[axis]).eqNullSafe(F.col(name))

    keyed = F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("t").isNotNull()
    own = (F.col("o.dx") == 0) & (F.col("o.dy") == 0) & (F.col("o.dt") == 0) & keyed
    return dealt.select(*by, *_BLOCK, "x", "y", "t", value, _offsets_column()).select(
        *by, *_BLOCK, value, *[(F.col(axis) + F.col(f"o.d{axis}")).alias(f"t{axis}") for axis in _BITS], own.alias("is_self")
    ).filter(inside("x", "block_x") & inside("y", "block_y") & inside("t", "block_t"))


def _numbered(cube: DataFrame, value: str, by: tuple[str, ...]) -> tuple[DataFrame, list[WindowSpec]]:
    """Cells dealt to blocks, with ``is_self`` where the block is their own, and the 9 windows around a cell.

    ``place`` numbers the cells of a block and those that touch it.  The numbers leave gaps between lines of
    slices, so that no window reaches into the next line.
    """
    # A block has these many indices on an axis, one more at either end, and a gap.
    per_y, per_x = (1 << _BITS["t"]) + 4, ((1 << _BITS["t"]) + 4) * ((1 << _BITS["y"]) + 4)
    within = {axis: F.col(axis) - F.shiftleft(F.col(name), bits) for name, (axis, bits) in zip(_BLOCK, _BITS.items())}
    own = F.lit(True)
    for axis, bits in _BITS.items():
        own = own & within[axis].between(0, (1 << bits) - 1)
    cells = _dealt_to_blocks(cube, value, by, 2).select(
        *by, *_BLOCK, "x", "y", "t", value, own.alias("is_self"),
        (within["x"] * per_x + within["y"] * per_y + within["t"]).alias("place"),
    )
    block = Window.partitionBy(*by, *_BLOCK).orderBy("place")
    lines = [dx * per_x + dy * per_y for dx, dy in product((-1, 0, 1), repeat=2)]
    return cells, [block.rangeBetween(line - 1, line + 1) for line in lines]


def _occupied_sums(cube: DataFrame, value: str, by: tuple[str, ...]) -> DataFrame:
    cells, runs = _numbered(cube, value, by)
    v = F.col(value)

    def total(of: Column) -> Column:
        parts = [of.over(run) for run in runs]
        return F.when(F.coalesce(*parts).isNotNull(), reduce(add, [F.coalesce(part, F.lit(0)) for part in parts]))

    totals = cells.select(
        *by, "x", "y", "t", "is_self", value,
        total(F.count(F.lit(1))).alias("w_len"), total(F.sum(v)).alias("w_sum"), total(F.sum(v * v)).alias("w_sum_sq"),
    )
    return totals.filter("is_self").select(*by, "x", "y", "t", value, "w_len", "w_sum", "w_sum_sq")


def neighbour_pairs(cube: DataFrame, value: str = "n") -> DataFrame:
    """Every ordered pair of occupied cells within one step on all three axes, self pairs included.

    Pairs are made after the shuffle, which carries each cell about once.
    """
    cells, runs = _numbered(cube, value, ())
    other = F.struct(F.col("x").alias("nb_x"), F.col("y").alias("nb_y"), F.col("t").alias("nb_t"), F.col(value).alias("nb_" + value))
    around = F.flatten(F.array(*[F.collect_list(other).over(run) for run in runs]))
    found = cells.select("x", "y", "t", value, "is_self", around.alias("around")).filter("is_self")
    return found.select("x", "y", "t", value, F.inline("around"))


def clipped_bounds(cells: DataFrame, max_x, max_y, max_t) -> DataFrame:
    """Add the neighbourhood range clipped to ``0..max`` on each axis, and its volume ``w_len``.

    The maxima are numbers or columns (one extent per run, say).
    """
    cols = {}
    for axis, hi in (("x", max_x), ("y", max_y), ("t", max_t)):
        c = F.col(axis)
        top = hi if isinstance(hi, Column) else F.lit(int(hi))
        cols[f"{axis}_lo"] = F.greatest(c - 1, F.lit(0).cast("bigint"))
        cols[f"{axis}_hi"] = F.least(c + 1, top.cast("bigint"))
    out = cells.withColumns(cols)
    span = [(F.col(f"{a}_hi") - F.col(f"{a}_lo") + 1) for a in ("x", "y", "t")]
    return out.withColumn("w_len", (span[0] * span[1] * span[2]).cast("bigint"))
