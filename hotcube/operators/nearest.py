"""The nearest site to each of many points, however far away, without comparing all pairs.

Sites are summed up in a pyramid of square cells: each level's cells are ``FAN_OUT`` times as wide
as those of the level below, and every cell that holds sites knows the box around them.  A
search starts at the top for all points at once.  On each level a point keeps a cell only if the
cell's nearest corner could beat the farthest corner of the best one, and goes on to the cells
inside it.  A dropped cell can hold no nearer site, so the result is exact, and a point meets a
few cells per level, whether sites are far away or crowded in one spot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotcube.functions.geo import METRES_PER_DEGREE
from hotcube.sources.workspace import fresh_path

# Width in degrees of the finest cells (about a metre), how much wider each level is, and the
# number of levels: cells of the top level are wider than the globe.
FINEST = 1e-5
FAN_OUT = 8
LEVELS = 9
# Distances are compared with this much tolerance while cells are dropped, so that rounding drops none in doubt.
_SLACK = 1.0 + 1e-9

_PYRAMID_SCHEMA = (
    "i bigint, j bigint, above_i bigint, above_j bigint, "
    "lat_min double, lat_max double, lon_min double, lon_max double, level int"
)


def _metres(d_lat: Column, d_lon: Column, shrink: Column) -> Column:
    north = F.lit(METRES_PER_DEGREE) * d_lat
    east = F.lit(METRES_PER_DEGREE) * shrink * d_lon
    return F.sqrt(north * north + east * east)


def _pyramid(sites: DataFrame) -> str:
    """Write all levels of cells that hold ``sites(lat, lon)``; returns the table's path."""
    steps = [FAN_OUT**k for k in range(LEVELS)]
    levels = F.explode(F.array(*[F.struct(F.lit(k).alias("level"), F.lit(s).cast("bigint").alias("step")) for k, s in enumerate(steps)]))
    fine = sites.select("lat", "lon", *[F.floor((F.col(c) + 360.0) / FINEST).alias(f"{c}_cell") for c in ("lat", "lon")])

    def at(axis: str, wider: int = 1) -> Column:
        return F.floor(F.col(f"{axis}_cell") / (F.col("l.step") * wider))

    cells = fine.select("*", levels.alias("l")).groupBy(
        F.col("l.level").alias("level"), at("lat").alias("i"), at("lon").alias("j"),
        at("lat", FAN_OUT).alias("above_i"), at("lon", FAN_OUT).alias("above_j"),
    ).agg(*[f(c).alias(f"{c}_{name}") for c in ("lat", "lon") for f, name in ((F.min, "min"), (F.max, "max"))])
    path = fresh_path(sites.sparkSession, "site_pyramid")
    cells.write.partitionBy("level").parquet(path)
    return path


def nearest_sites(points: DataFrame, sites: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``point_id, site_id, carry..., distance_m`` for every row of ``points(point_id, lat, lon)``.

    ``point_id`` must be unique.  ``sites`` has ``site_id, lat, lon`` and the columns named in
    ``carry``; sites without a position are left out, and of equally near ones the smallest
    ``site_id`` counts.  Distances are on the ground scale of :mod:`hotcube.functions.geo`, at the
    point's latitude.  Without any site the result is empty.
    """
    placed = sites.filter("lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)")
    path = _pyramid(placed)
    shrink = F.cos(F.radians(F.col("lat"))).alias("shrink")
    found = points.select("point_id", "lat", "lon", shrink, *[F.lit(0).cast("bigint").alias(c) for c in ("i", "j")])

    def gap(axis: str) -> Column:
        # From the point to the nearest edge of the box; 0 inside it.
        return F.greatest(F.lit(0.0), F.col(f"{axis}_min") - F.col(axis), F.col(axis) - F.col(f"{axis}_max"))

    def reach(axis: str) -> Column:
        return F.greatest(F.abs(F.col(f"{axis}_min") - F.col(axis)), F.abs(F.col(f"{axis}_max") - F.col(axis)))

    own = Window.partitionBy("point_id")
    pyramid = points.sparkSession.read.schema(_PYRAMID_SCHEMA).parquet(path)
    for level in reversed(range(LEVELS)):
        cells = pyramid.filter(F.col("level") == level).drop("level")
        if level == LEVELS - 1:
            cells = cells.withColumns({"above_i": F.lit(0).cast("bigint"), "above_j": F.lit(0).cast("bigint")})
        inside = found.withColumnsRenamed({"i": "above_i", "j": "above_j"}).join(cells, ["above_i", "above_j"])
        bounds = inside.select(
            "point_id", "lat", "lon", "shrink", "i", "j",
            _metres(gap("lat"), gap("lon"), F.col("shrink")).alias("near"),
            F.min(_metres(reach("lat"), reach("lon"), F.col("shrink"))).over(own).alias("best"),
        )
        found = bounds.filter(F.col("near") <= F.col("best") * _SLACK + 1e-9).select("point_id", "lat", "lon", "shrink", "i", "j")
    stand = placed.select(
        "site_id", F.col("lat").alias("site_lat"), F.col("lon").alias("site_lon"), *carry,
        *[F.floor((F.col(c) + 360.0) / FINEST).alias(k) for c, k in (("lat", "i"), ("lon", "j"))],
    )
    # Of sites in one place only the first can be the result.
    first = stand.groupBy("i", "j", "site_lat", "site_lon").agg(F.min(F.struct("site_id", *carry)).alias("site"))
    distance = _metres(F.col("site_lat") - F.col("lat"), F.col("site_lon") - F.col("lon"), F.col("shrink"))
    measured = found.join(first, ["i", "j"]).select("point_id", F.struct(distance.alias("distance_m"), "site.*").alias("hit"))
    return measured.groupBy("point_id").agg(F.min("hit").alias("hit")).select(
        "point_id", "hit.site_id", *[f"hit.{c}" for c in carry], "hit.distance_m"
    )
