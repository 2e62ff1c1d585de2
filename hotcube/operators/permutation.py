"""How often randomly dealt values would give a site's neighbours so high or so low a total.

A site keeps its own value; those of the other sites are dealt anew to its neighbours, each value at
most once.  The share of deals whose total reaches the real one is a p-value that assumes nothing
about how values are distributed.

All sites share the same ``DEALS`` deals: each is a short list of different sites, long enough for the
largest neighbourhood.  A site takes as many of them as it has neighbours, passing over itself.
Deals name sites by their place in the order of ids, so the result does not depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotcube.sources.workspace import fresh_path

DEALS = 10_000
# Totals that differ by less count as equal.
TOLERANCE = 1e-9


def numbered(rows: DataFrame, key: str, name: str = "place") -> DataFrame:
    """``rows`` with their place 0, 1, ... in the order of a unique ``key``, found range by range."""
    spark = rows.sparkSession
    path = fresh_path(spark, "numbered")
    # Written, so that the ranges stay as they are.
    rows.repartitionByRange(key).withColumn("part", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    sizes = sorted((r["part"], r["count"]) for r in ranged.groupBy("part").count().collect())
    first = list(zip([part for part, _ in sizes], accumulate((n for _, n in sizes), initial=0)))
    before = F.broadcast(spark.createDataFrame(first, "part int, before long"))
    own = F.row_number().over(Window.partitionBy("part").orderBy(key)) - 1
    return ranged.join(before, "part").withColumn(name, F.col("before") + own).drop("part", "before")


def _deals(sites: DataFrame, width: int, deals: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of ``width`` different sites per deal (all sites, if fewer); ``sites`` has ``place, value``."""
    spark, n = sites.sparkSession, sites.count()
    places = np.array([np.random.default_rng([seed, k]).choice(n, min(width, n), replace=False) for k in range(deals)])
    drawn = np.unique(places)
    wanted = spark.createDataFrame(pa.table({"place": drawn}))
    found = sites.join(F.broadcast(wanted), "place").select("place", "value").toArrow()
    values = np.empty(len(drawn))
    values[np.searchsorted(drawn, found["place"].to_numpy())] = found["value"].to_numpy()
    return places, values[np.searchsorted(drawn, places)]


def permutation_p(sites: DataFrame, totals: DataFrame, deals: int = DEALS, seed: int = 0) -> DataFrame:
    """``totals`` with ``p_high`` and ``p_low``, the share of deals that give at least or at most ``others``.

    ``sites`` has a unique ``id`` and a ``value``.  ``totals`` has the ``id`` of a site, ``n_others``, its number
    of neighbours other than itself, and ``others``, their total.  Without such neighbours both are 1.
    """
    spark = sites.sparkSession
    placed = numbered(sites.select("id", "value"), "id")
    width = totals.agg(F.max("n_others")).first()[0] or 0
    # One more than needed, to pass over the site itself.
    shared = spark.sparkContext.broadcast(_deals(placed, width + 1, deals, seed) if width else None)

    @F.arrow_udf("struct<p_high: double, p_low: double>")
    def compare(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            shares = []
            for place, value, n, others in zip(*(column.to_pylist() for column in batch)):
                if not n:
                    shares.append({"p_high": 1.0, "p_low": 1.0})
                    continue
                places, values = shared.value
                dealt = values[:, :n].sum(axis=1)
                itself = np.flatnonzero((places[:, :n] == place).any(axis=1))
                if len(itself):
                    dealt[itself] += values[itself, n] - value
                shares.append({"p_high": float((dealt >= others - TOLERANCE).mean()), "p_low": float((dealt <= others + TOLERANCE).mean())})
            yield pa.array(shares, pa.struct([("p_high", pa.float64()), ("p_low", pa.float64())]))

    joined = totals.join(placed.select("id", "place", F.col("value").alias("own_value")), "id")
    judged = joined.withColumn("p", compare(F.col("place"), F.col("own_value"), F.col("n_others").cast("long"), F.col("others")))
    return judged.select(*totals.columns, "p.p_high", "p.p_low")
