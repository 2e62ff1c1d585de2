"""Column expressions: strict parsing, normal tails, grid and time arithmetic, ground sizes."""

import math

import pytest
from pyspark.sql import functions as F

from hotcube.functions.binning import cell_center, slice_index, slice_start
from hotcube.functions.geo import square_height_deg
from hotcube.functions.normal import normal_tails, two_sided_p
from hotcube.functions.parse import parse_decimal, parse_utc_timestamp, time_pattern
from hotcube.operators.points import axis_cells, cell_of_point
from hotcube.specs import GridSpec, TimeSpec


def test_timestamps_are_strict_and_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = {
            " 2015-01-01 00:00:00 ": 1420070400000,
            "2015-01-01 00:00:00": 1420070400000,
            "2016-02-29 23:59:59": 1456790399000,
            "2015-02-30 00:00:00": None,
            "2015-02-29 00:00:00": None,
            "2015-01-01 24:00:00": None,
            "2015-1-01 00:00:00": None,
            "2015/01/01 00:00:00": None,
            "2015-01-01T00:00:00": None,
            "01/23/2015 21:40": None,
            "": None,
            None: None,
        }
        df = spark.createDataFrame([(k,) for k in rows], "s string")
        got = {r.s: r.ms for r in df.select("s", F.unix_millis(parse_utc_timestamp("s")).alias("ms")).collect()}
        assert got == rows
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_decimals_accept_only_plain_numbers(spark):
    rows = {
        "40.5": 40.5, "  -73.9 ": -73.9, "-7.39E1": -73.9, "1e5": 1e5, ".5": 0.5, "+3": 3.0,
        "40.68107079006005": 40.68107079006005,
        "NaN": None, "Infinity": None, "inf": None, "1.5d": None, "0x1p3": None, "40,7521": None,
        "": None, None: None, "n/a": None, "-": None, "1e": None, "4" * 3000 + "x": None,
    }
    df = spark.createDataFrame([(k,) for k in rows], "s string")
    got = {r.s: r.v for r in df.select("s", parse_decimal("s").alias("v")).collect()}
    assert got == rows


def test_two_sided_p_golden_values(spark):
    df = spark.createDataFrame([(1.645,), (-1.96,), (2.576,), (-3.291,)], "z double")
    got = [r.p for r in df.select(two_sided_p(F.col("z")).alias("p")).collect()]
    assert [round(p, 3) for p in got] == [0.1, 0.05, 0.01, 0.001]


def test_tails_match_erfc_with_relative_accuracy(spark):
    zs = [i / 8.0 for i in range(-300, 301)] + [0.0, 37.5, -37.5, 38.4]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    below, above = normal_tails(F.col("z"))
    for r in df.select("z", below.alias("lo"), above.alias("hi")).collect():
        exact_hi = 0.5 * math.erfc(r.z / math.sqrt(2.0))
        exact_lo = 0.5 * math.erfc(-r.z / math.sqrt(2.0))
        for got, exact in ((r.hi, exact_hi), (r.lo, exact_lo)):
            if exact < 1e-300:
                # Below 1e-300 doubles lose precision (subnormals); only smallness is checked.
                assert got < 1e-299
            else:
                assert abs(got - exact) <= 1e-12 * exact, (r.z, got, exact)
        assert abs(r.lo + r.hi - 1.0) < 1e-15


def test_null_scores_give_null_tails(spark):
    df = spark.createDataFrame([(None,)], "z double")
    below, above = normal_tails(F.col("z"))
    r = df.select(below.alias("lo"), above.alias("hi"), two_sided_p(F.col("z")).alias("p")).first()
    assert (r.lo, r.hi, r.p) == (None, None, None)


GRID = GridSpec(0.0, 10.0, -10.0, 0.0, 1.0)


def test_grid_indices_golden(spark):
    pts = [(0.123, -0.123), (1.123, -1.123), (7.123, -7.123), (11.0, -11.0), (5.0, -11.0),
           (0.0, 0.0), (1.0, -1.0), (9.2133214125122, -2.124124125325)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    both = {(r.lat, r.lon): (r.y, r.x) for r in cell_of_point(df, GRID).collect()}
    apart = {(r.lat, r.lon): (r.y, r.x) for r in axis_cells(df, GRID).collect()}
    assert apart[(0.123, -0.123)] == (0, 9)
    assert apart[(1.123, -1.123)] == (1, 8)
    assert apart[(7.123, -7.123)] == (7, 2)
    assert apart[(11.0, -11.0)] == (None, None)
    assert apart[(5.0, -11.0)] == (5, None)
    assert both[(5.0, -11.0)] == (None, None)
    assert both[(0.0, 0.0)] == (0, 10)
    assert both[(1.0, -1.0)] == (1, 9)
    assert both[(9.2133214125122, -2.124124125325)] == (9, 7)


def test_grid_maxima_and_default_extent():
    assert (GRID.max_y, GRID.max_x) == (10, 10)
    assert (GridSpec(0.0, 10.0, -10.0, 0.0, 0.1).max_y, GridSpec(0.0, 10.0, -10.0, 0.0, 0.1).max_x) == (100, 100)
    from hotcube.specs import DEFAULT_GRID, DEFAULT_TIME
    assert (DEFAULT_GRID.max_y, DEFAULT_GRID.max_x, DEFAULT_TIME.max_t) == (440, 558, 4379)


def test_cell_centre_round_trip(spark):
    grid = GridSpec(0.0, 10.0, -10.0, 0.0, 0.001)
    df = spark.createDataFrame([(3.4724, -4.9342)], "lat double, lon double")
    cell = cell_of_point(df, grid).first()
    assert (cell.y, cell.x) == (3472, 5065)
    centre = spark.createDataFrame([(cell.y, cell.x)], "y bigint, x bigint").select(
        cell_center(F.col("y"), 0.0, 0.001).alias("lat"), cell_center(F.col("x"), -10.0, 0.001).alias("lon")
    ).first()
    assert (round(centre.lat, 4), round(centre.lon, 4)) == (3.4725, -4.9345)
    back = cell_of_point(spark.createDataFrame([(centre.lat, centre.lon)], "lat double, lon double"), grid).first()
    assert (back.y, back.x) == (3472, 5065)


def test_time_slices_golden(spark):
    time = TimeSpec.from_text("2015-01-01 00:00:00", 172_800_000, "2015-12-31 23:59:59")
    texts = ["2015-01-01 00:00:00", "2015-01-03 00:00:00", "2015-12-31 23:59:59",
             "2014-12-31 23:59:59", "2014-12-30 00:00:00"]
    df = spark.createDataFrame([(s,) for s in texts], "s string").withColumn("ts", parse_utc_timestamp("s"))
    got = {r.s: r.t for r in df.select("s", slice_index(F.col("ts"), time).alias("t")).collect()}
    assert got == {texts[0]: 0, texts[1]: 1, texts[2]: 182, texts[3]: 0, texts[4]: -1}
    start = spark.range(1).select(F.unix_millis(slice_start(F.lit(0).cast("bigint"), time)).alias("ms")).first()
    assert start.ms == 1420070400000
    assert time.max_t == 182
    for step, expected in ((86_400_000, 364), (43_200_000, 729), (604_800_000, 52), (31_449_600_000, 1)):
        assert TimeSpec.from_text("2015-01-01 00:00:00", step, "2015-12-31 23:59:59").max_t == expected


def test_square_cell_height_golden(spark):
    df = spark.createDataFrame([(0.001, 40.477399), (0.003, 40.917577)], "d double, lat double")
    got = [math.floor(r.h * 1e7) for r in df.select(square_height_deg(F.col("lat"), F.col("d")).alias("h")).collect()]
    assert got == [7606, 22669]


@pytest.mark.parametrize("size", [0.0, -1.0])
def test_non_positive_sizes_are_rejected(size):
    with pytest.raises(ValueError):
        GridSpec(0.0, 1.0, 0.0, 1.0, size)
    with pytest.raises(ValueError):
        TimeSpec(0, int(size))


def test_times_in_other_formats(spark):
    texts = [" 04/03/2015 17:05", "4/3/2015 17:05", "30/02/2015 17:05", None, "2015-03-04 17:05:00"]
    parsed = spark.createDataFrame([(t,) for t in texts], "t string").select(
        F.date_format(parse_utc_timestamp("t", "dd/MM/yyyy HH:mm"), "yyyy-MM-dd HH:mm").alias("t"))
    assert [r.t for r in parsed.collect()] == ["2015-03-04 17:05", None, None, None, None]
    iso = spark.createDataFrame([("2015-03-04T17:05:06.250",)], "t string").select(
        F.unix_millis(parse_utc_timestamp("t", "yyyy-MM-dd'T'HH:mm:ss.SSS")))
    assert iso.first()[0] == 1425488706250
    for unknown in ("yyyy-MM-dd hh a", "HH:mm", "yyyy-MM-dd 'T"):
        with pytest.raises(ValueError, match="time format"):
            time_pattern(unknown)
