"""Permutation tests of stands against all deals, and slices published as they close."""

import math
import os
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from hotcube.plans import core
from hotcube.plans.stand_jobs import neighbourhood_permutation_p
from hotcube.streaming.slice_alerts import hot_cells_per_slice, read_alerts, start_slice_alerts
from hotcube.streaming.stream_jobs import trip_line_stream
from test_gistar import SITE_VALUES
from test_jobs import ORIGIN, make_lines

LISTS = {10: (4, 5), 20: (3, 4, 5), 30: (0, 3, 4, 5, 6), 40: (4,), 50: (99,), 60: (0, 1)}


def exact(own, others, values, site):
    pool = [v for k, v in enumerate(values) if k != site]
    totals = [sum(deal) for deal in combinations(pool, len(others))]
    return [sum(t >= sum(others) - 1e-9 for t in totals) / len(totals), sum(t <= sum(others) + 1e-9 for t in totals) / len(totals)]


def test_shares_of_deals_are_near_the_exact_ones(spark):
    sites = spark.createDataFrame(list(enumerate(SITE_VALUES)), "id bigint, value double")
    edges = spark.createDataFrame([(band, 4, nb) for band, nbs in LISTS.items() for nb in nbs], "band int, id bigint, neighbour_id bigint")
    runs = [{r.band: r for r in neighbourhood_permutation_p(sites.repartition(k), edges.repartition(k), by=("band",)).collect()} for k in (1, 8)]
    assert [(b, r.p_high, r.p_low) for b, r in sorted(runs[0].items())] == [(b, r.p_high, r.p_low) for b, r in sorted(runs[1].items())]
    got = runs[0]
    assert [exact(4, [SITE_VALUES[k] for k in LISTS[b] if k != 4], SITE_VALUES, 4)[0] for b in (10, 20, 30)] == pytest.approx([2 / 7, 1 / 21, 2 / 35])
    for band in (10, 20, 30, 40, 60):
        want = exact(4, [SITE_VALUES[k] for k in LISTS[band] if k != 4], SITE_VALUES, 4)
        for p, q in zip((got[band].p_high, got[band].p_low), want):
            assert abs(p - q) <= 0.001 + 6 * math.sqrt(q * (1 - q) / 10000)
    assert (got[40].p_high, got[40].p_low) == (1, 1)
    assert (got[50].w_len, got[50].p_high, got[50].p_low) == (0, None, None)


def test_slices_are_published_once_however_lines_arrive(spark, scratch):
    slow = F.col("trip_id") % 41 == 0
    lines = make_lines(spark).withColumn("ingested_at", F.when(slow, F.col("ingested_at") + timedelta(hours=9)).otherwise(F.col("ingested_at")))
    rows = lines.orderBy("ingested_at", "trip_id").collect()
    results = []
    for pieces in (1, 5):
        landing, out = os.path.join(scratch, f"in{pieces}"), os.path.join(scratch, f"out{pieces}")
        step = -(-len(rows) // pieces)
        for k in range(pieces):
            # One file arrives, the stream catches up and stops.
            spark.createDataFrame(rows[k * step : (k + 1) * step], lines.schema).coalesce(1).write.mode("append").parquet(landing)
            start_slice_alerts(trip_line_stream(spark, landing), f"{out}/checkpoint", f"{out}/alerts")
        results.append(sorted(tuple(r) for r in read_alerts(spark, f"{out}/alerts").collect()))
        still_open = spark.read.parquet(f"{out}/alerts/open").filter(F.col("batch") == pieces - 1).agg(F.min("t")).first()[0]
        newest = rows[-1].ingested_at
        closes = (newest.astimezone(ORIGIN.tzinfo) - ORIGIN) / timedelta(hours=2) - 2
        assert still_open is None or still_open > closes
    assert results[0] == results[1] and results[0]

    binned = core.binned_lines(lines, keep=("ingested_at",))
    closing = F.lit(ORIGIN) + F.make_dt_interval(hours=((F.col("t") + 2) * 2).cast("int"))
    cube = binned.filter(F.col("ingested_at") < closing).filter(closing <= F.lit(rows[-1].ingested_at)).groupBy("x", "y", "t").agg(F.count("*").alias("n"))
    assert results[0] == sorted(tuple(r) for r in hot_cells_per_slice(cube).collect())
    late = spark.read.parquet(f"{scratch}/out5/alerts/late")
    assert late.count() == binned.filter(F.col("ingested_at") >= closing).count() > 0
