"""Finding the named zone in which a point lies.

A zone's border is a ring of corners.  A point lies inside if an odd number of the ring's sides
pass east of it.  Comparing each point with each side would be a cross join.  Instead, every cell
of a coarse grid gets the zones that reach into it, each with only those sides that can pass east
of a point there.  A point then meets one row, that of its own cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The least side of a cell in degrees, and the most cells along each axis.
CELL_SIZE = 0.005
MOST_CELLS = 256


def _cell(degrees: Column, size: float) -> Column:
    return F.floor(degrees / size)


def _sides(zones: DataFrame) -> DataFrame:
    """``zone_id, sides`` and the extent of each usable ring; the last corner is joined to the first."""
    finite = lambda degrees: degrees.isNotNull() & (F.abs(degrees) < float("inf"))
    usable = (F.size("ring") >= 3) & F.forall("ring", lambda c: finite(c["lat"]) & finite(c["lon"]))
    lats, lons = F.transform("ring", lambda c: c["lat"]), F.transform("ring", lambda c: c["lon"])
    after = F.concat(F.slice("ring", 2, F.size("ring")), F.slice("ring", 1, 1))
    sides = F.zip_with("ring", after, lambda a, b: F.struct(
        a["lat"].alias("a_lat"), a["lon"].alias("a_lon"), b["lat"].alias("b_lat"), b["lon"].alias("b_lon"),
    ))
    # A level side passes no point.
    return zones.filter(usable).select(
        "zone_id", F.filter(sides, lambda s: s["a_lat"] != s["b_lat"]).alias("sides"),
        F.array_min(lats).alias("min_lat"), F.array_max(lats).alias("max_lat"),
        F.array_min(lons).alias("min_lon"), F.array_max(lons).alias("max_lon"),
    )


def _passes_east(side: Column, lat: Column, lon: Column) -> Column:
    crossed = (side["a_lat"] > lat) != (side["b_lat"] > lat)
    at = side["a_lon"] + (lat - side["a_lat"]) * (side["b_lon"] - side["a_lon"]) / (side["b_lat"] - side["a_lat"])
    return crossed & (lon < at)


class ZoneIndex:
    """The zones of ``zones(zone_id, ring)`` by grid cell; ``ring`` is an array of ``(lat, lon)``.

    Rings of fewer than three corners, or with a missing or infinite coordinate, contain nothing.
    """

    def __init__(self, zones: DataFrame):
        rings = _sides(zones)
        spans = rings.agg(*(F.max(f"max_{a}") - F.min(f"min_{a}") for a in ("lat", "lon"))).first()
        # Coarser cells for wide areas, so that one far corner cannot make the index large.
        self.size = size = max(CELL_SIZE, *((s or 0.0) / MOST_CELLS for s in spans))
        lon_cells = F.sequence(_cell(F.col("min_lon"), size), _cell(F.col("max_lon"), size) + 1)
        lat_cells = F.sequence(_cell(F.col("min_lat"), size), _cell(F.col("max_lat"), size))
        cells = rings.select("zone_id", "sides", F.explode(lat_cells).alias("zone_y"), "min_lon", "max_lon")
        level = F.filter("sides", lambda s: F.col("zone_y").between(
            _cell(F.least(s["a_lat"], s["b_lat"]), size), _cell(F.greatest(s["a_lat"], s["b_lat"]), size)))
        cells = cells.select("zone_id", "zone_y", level.alias("sides"), F.explode(lon_cells).alias("zone_x"))
        # One cell more to the east, as the place where a side passes is rounded.
        east = F.filter("sides", lambda s: _cell(F.greatest(s["a_lon"], s["b_lon"]), size) + 1 >= F.col("zone_x"))
        self.cells = cells.select("zone_id", "zone_y", "zone_x", east.alias("sides")).filter(F.size("sides") > 0).groupBy(
            "zone_y", "zone_x").agg(F.sort_array(F.collect_list(F.struct("zone_id", "sides"))).alias("zones_here"))

    def zone_of(self, points: DataFrame, lat: str = "lat", lon: str = "lon", name: str = "zone_id") -> DataFrame:
        """Add the smallest id of the zones that contain the point; NULL in none, or without a coordinate.

        Rows are neither lost nor repeated.  A crowded cell is split by adaptive execution where
        the index is too large to be sent to every task.
        """
        inside = lambda zone: F.size(F.filter(zone["sides"], lambda s: _passes_east(s, F.col(lat), F.col(lon)))) % 2 == 1
        here = (_cell(F.col(lat), self.size) == F.col("zone_y")) & (_cell(F.col(lon), self.size) == F.col("zone_x"))
        return points.join(self.cells, here, "left").select(
            *points.columns, F.get(F.filter("zones_here", inside), F.lit(0))["zone_id"].alias(name)
        )
