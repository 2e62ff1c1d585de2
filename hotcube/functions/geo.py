"""Ground distances of grid cells on a spherical Earth.

One degree of latitude is taken as 111,300 metres; a degree of longitude shrinks
with the cosine of the latitude.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metres per degree of latitude.
METRES_PER_DEGREE = 111300.0


def cell_width_m(lat: Column, delta_lon) -> Column:
    """East-west metres spanned by ``delta_lon`` degrees of longitude at latitude ``lat``."""
    d = delta_lon if isinstance(delta_lon, Column) else F.lit(float(delta_lon))
    return F.lit(METRES_PER_DEGREE) * F.cos(F.radians(lat)) * d


def square_height_deg(lat: Column, delta_lon) -> Column:
    """The latitude span that makes a ``delta_lon`` wide cell at ``lat`` square on the ground."""
    return cell_width_m(lat, delta_lon) / F.lit(METRES_PER_DEGREE)
