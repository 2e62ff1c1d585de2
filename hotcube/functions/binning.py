"""Cell and time-slice index expressions, and their inverses.

All arithmetic is on binary doubles with no epsilon, so a point exactly on an upper
edge falls into an extra last cell.  Time slices truncate toward zero: up to one step
before the origin is slice 0, earlier times are negative slices.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hotcube.specs import GridSpec, TimeSpec


def _d(v) -> Column:
    # Settings arrive as Python numbers (folded to literals) or as columns (one per run).
    return v if isinstance(v, Column) else F.lit(float(v))


def in_range(value: Column, lo: float, hi: float) -> Column:
    """``lo <= value <= hi``; NULL input gives NULL (treated as false by filters)."""
    return (value >= _d(lo)) & (value <= _d(hi))


def axis_index_unchecked(value: Column, lo: float, size: float) -> Column:
    """``floor(|lo - value| / size)`` as BIGINT, for a value already known to be in range."""
    return F.floor(F.abs(_d(lo) - value) / _d(size)).cast("bigint")


def axis_index(value: Column, lo: float, hi: float, size: float) -> Column:
    """The cell index along one axis, or NULL when the value is outside ``[lo, hi]``."""
    return F.when(in_range(value, lo, hi), axis_index_unchecked(value, lo, size))


def in_box(lat: Column, lon: Column, grid: GridSpec) -> Column:
    """Both coordinates non-null and inside the closed box."""
    return (
        lat.isNotNull() & lon.isNotNull()
        & in_range(lat, grid.lat_min, grid.lat_max)
        & in_range(lon, grid.lon_min, grid.lon_max)
    )


def trunc_div(a: Column, b: Column) -> Column:
    """SQL ``div``: BIGINT division truncated toward zero."""
    return F.call_function("div", a.cast("bigint"), b.cast("bigint"))


def slice_of_millis(ms: Column, origin_ms: Column | int, step_ms: Column | int) -> Column:
    """Slice number of an epoch-millisecond column; origin and step may be columns."""
    origin = origin_ms if isinstance(origin_ms, Column) else F.lit(int(origin_ms))
    step = step_ms if isinstance(step_ms, Column) else F.lit(int(step_ms))
    return trunc_div(ms - origin, step)


def slice_index(ts: Column, time: TimeSpec) -> Column:
    """``(ms(ts) - origin_ms) div step_ms`` for a TIMESTAMP column."""
    return slice_of_millis(F.unix_millis(ts), time.origin_ms, time.step_ms)


def slice_start_millis(t: Column, time: TimeSpec) -> Column:
    return F.lit(time.origin_ms) + t * F.lit(time.step_ms)


def floor_div(a: Column, b: Column | int) -> Column:
    """BIGINT division rounded toward negative infinity."""
    d = b if isinstance(b, Column) else F.lit(int(b))
    return trunc_div(a - F.pmod(a, d), d)


def slice_start(t: Column, time: TimeSpec) -> Column:
    """The nominal start instant of slice ``t``: ``origin + t * step``."""
    return F.timestamp_millis(slice_start_millis(t, time))


def cell_center(index: Column, lo: float, size: float) -> Column:
    """``lo + index * size + size / 2``, added in that order."""
    return _d(lo) + index * _d(size) + _d(size) / _d(2.0)
