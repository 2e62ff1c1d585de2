"""Space-time hot-spot analysis on Spark.

Bins time-stamped, geolocated events into a space-time grid, totals each cell's
neighbourhood, scores every cell with the Getis-Ord Gi* statistic and a p-value, and
returns ranked results that map back to coordinates and times.  Every step is a
lazy DataFrame transform built from native Spark expressions.
"""

from hotcube.specs import DEFAULT_GRID, DEFAULT_TIME, GridSpec, TimeSpec

__all__ = ["DEFAULT_GRID", "DEFAULT_TIME", "GridSpec", "TimeSpec"]
