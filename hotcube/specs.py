"""Grid and time-axis settings of a hot-spot run.

Both specs are frozen values that the operators turn into literals, so Catalyst can
fold them into the generated code.  Validation happens when a spec is built, before
any data is read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime, timezone

TIME_FORMAT = "%Y-%m-%d %H:%M:%S"


def parse_utc_millis(text: str) -> int:
    """Milliseconds since the epoch of a ``yyyy-MM-dd HH:mm:ss`` text read in UTC."""
    moment = datetime.strptime(text, TIME_FORMAT).replace(tzinfo=timezone.utc)
    return int(moment.timestamp()) * 1000


def trunc_div(a: int, b: int) -> int:
    """Integer division truncated toward zero, as SQL ``div`` does."""
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


@dataclass(frozen=True)
class GridSpec:
    """A closed latitude/longitude box cut into square cells of ``cell_size`` degrees.

    Cell indices count from the minimum corner: ``y`` grows north, ``x`` grows east.
    The upper edges are inclusive, so an axis has ``max_index + 1`` cells.
    """

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float
    cell_size: float

    def __post_init__(self) -> None:
        if self.cell_size is None or not (self.cell_size > 0):
            raise ValueError(f"cell size must be positive, got {self.cell_size!r}")
        for name in ("lat_min", "lat_max", "lon_min", "lon_max"):
            value = getattr(self, name)
            if value is None or math.isnan(value):
                raise ValueError(f"{name} must be a number, got {value!r}")
        if not (self.lat_min < self.lat_max and self.lon_min < self.lon_max):
            raise ValueError("the box needs lat_min < lat_max and lon_min < lon_max")

    @property
    def max_y(self) -> int:
        """Index of the cell that holds the northern edge."""
        return math.floor(abs(self.lat_min - self.lat_max) / self.cell_size)

    @property
    def max_x(self) -> int:
        """Index of the cell that holds the eastern edge."""
        return math.floor(abs(self.lon_min - self.lon_max) / self.cell_size)


@dataclass(frozen=True)
class TimeSpec:
    """A time axis: slice ``t`` starts at ``origin + t * step`` (milliseconds, UTC)."""

    origin_ms: int
    step_ms: int
    end_ms: int | None = None

    def __post_init__(self) -> None:
        if self.step_ms is None or not (self.step_ms > 0):
            raise ValueError(f"time step must be positive, got {self.step_ms!r}")

    @classmethod
    def from_text(cls, origin: str, step_ms: int, end: str | None = None) -> "TimeSpec":
        if step_ms is None or not (step_ms > 0):
            raise ValueError(f"time step must be positive, got {step_ms!r}")
        end_ms = parse_utc_millis(end) if end is not None else None
        return cls(parse_utc_millis(origin), int(step_ms), end_ms)

    @property
    def max_t(self) -> int:
        """Slice of the end time, truncated toward zero like every slice."""
        if self.end_ms is None:
            raise ValueError("this time axis has no end")
        return trunc_div(self.end_ms - self.origin_ms, self.step_ms)


# Box of the default analysis (degrees): drop-offs of the New York City area.
DEFAULT_LAT_MIN = 40.477399
DEFAULT_LAT_MAX = 40.917577
DEFAULT_LON_MIN = -74.25909
DEFAULT_LON_MAX = -73.70009
# The default run: 0.001 degree cells and two-hour slices over 2015.
DEFAULT_CELL_SIZE = 0.001
DEFAULT_STEP_MS = 7_200_000
DEFAULT_ORIGIN = "2015-01-01 00:00:00"
DEFAULT_END = "2015-12-31 23:59:59"
# Southern bound of the legacy location filter, which read the latitude as a whole number.
LEGACY_FILTER_LAT_MIN = 40.0

DEFAULT_GRID = GridSpec(
    DEFAULT_LAT_MIN, DEFAULT_LAT_MAX, DEFAULT_LON_MIN, DEFAULT_LON_MAX, DEFAULT_CELL_SIZE
)
DEFAULT_TIME = TimeSpec.from_text(DEFAULT_ORIGIN, DEFAULT_STEP_MS, DEFAULT_END)

# Column names of the drop-off event in a trip line.
DROPOFF_COLUMNS = ("tpep_dropoff_datetime", "dropoff_latitude", "dropoff_longitude")
PICKUP_COLUMNS = ("tpep_pickup_datetime", "pickup_latitude", "pickup_longitude")
