"""Gi* for taxi stands: real-valued waiting anomalies with caller-supplied neighbour lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.functions.normal import two_sided_p
from hotcube.operators.cube import population_moments
from hotcube.operators.gistar import gi_star_sites as score_sites
from hotcube.operators.permutation import permutation_p
from hotcube.sources.tables import stand_links, taxi_stands


def _sites(spark: SparkSession, folder: str) -> DataFrame:
    stands = taxi_stands(spark, folder)
    return stands.filter(F.col("wait_anomaly").isNotNull()).select(
        F.col("stand_id").alias("id"), F.col("wait_anomaly").alias("value")
    )


def stand_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sum of squares and population variance of the stands' waiting anomalies."""
    m = population_moments(_sites(spark, folder), value="value", integral=False)
    return m.select(F.col("n_cells").alias("n"), "mean", "sum_sq", "variance")


def gi_star_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Per distance band and stand: neighbours, their total anomaly and the Gi* z-score."""
    edges = stand_links(spark, folder).select("band", F.col("stand_id").alias("id"), "neighbour_id")
    scored = score_sites(_sites(spark, folder), edges, by=("band",))
    return scored.select("band", F.col("id").alias("stand_id"), "w_len", "w_sum", "z")


def stand_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Stands whose neighbourhood anomaly is significant (rounded p in (0, 0.05]), per band."""
    scored = gi_star_sites(spark, folder).filter(F.col("z").isNotNull())
    rounded = scored.select(
        "band", "stand_id",
        F.round("z", 4).alias("zscore"),
        F.round(two_sided_p(F.col("z")), 4).alias("pvalue"),
    ).filter((F.col("pvalue") > 0) & (F.col("pvalue") <= 0.05))
    names = taxi_stands(spark, folder).select("stand_id", "stand_name")
    return rounded.join(names, "stand_id").select(
        "band", "stand_id", "stand_name", "zscore", "pvalue"
    ).orderBy("band", F.col("zscore").desc(), "stand_id")


def found_by_convention(stands: DataFrame, edges: DataFrame, by: tuple[str, ...], alpha: float = 0.05) -> DataFrame:
    """Significant sites when missing values count as 0, beside the result when they are dropped.

    ``stands(id, value)`` may lack values; ``edges`` are those of :func:`hotcube.operators.gistar.gi_star_sites`.
    ``found_by`` is ``zero``, ``dropped`` or ``both``.
    """
    def scored(sites: DataFrame, name: str) -> DataFrame:
        z = F.col("z")
        return score_sites(sites, edges, by=by).select(
            *by, "id", F.round(z, 4).alias(f"{name}_z"), F.round(two_sided_p(z), 4).alias(f"{name}_p")
        )

    zero = scored(stands.select("id", F.coalesce("value", F.lit(0.0)).alias("value")), "zero")
    dropped = scored(stands.filter("value IS NOT NULL"), "dropped")
    finds = [F.coalesce((F.col(p) > 0) & (F.col(p) <= alpha), F.lit(False)) for p in ("zero_p", "dropped_p")]
    found_by = F.when(finds[0] & finds[1], "both").when(finds[0], "zero").when(finds[1], "dropped")
    return zero.join(dropped, [*by, "id"], "left").withColumn("found_by", found_by).filter("found_by IS NOT NULL")


def stand_hotspots_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Stands found significant when missing waiting anomalies count as zero, when they are dropped, or both."""
    stands = taxi_stands(spark, folder).select(F.col("stand_id").alias("id"), F.col("wait_anomaly").alias("value"))
    edges = stand_links(spark, folder).select("band", F.col("stand_id").alias("id"), "neighbour_id")
    return found_by_convention(stands, edges, by=("band",)).withColumnRenamed("id", "stand_id")


def neighbourhood_permutation_p(sites: DataFrame, edges: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """The scores of :func:`hotcube.operators.gistar.gi_star_sites` with ``p_high`` and ``p_low`` from random deals.

    Both are NULL where no neighbour has a value.
    """
    itself = edges.filter("id = neighbour_id").select(*by, "id").distinct().withColumn("linked", F.lit(1))
    scored = score_sites(sites, edges, by=by).join(itself, [*by, "id"], "left").join(sites, "id")
    linked = F.coalesce("linked", F.lit(0))
    totals = scored.withColumns({"n_others": F.col("w_len") - linked, "others": F.col("w_sum") - linked * F.col("value")})
    judged = permutation_p(sites, totals.select(*by, "id", "w_len", "w_sum", "z", "n_others", "others"))
    known = F.col("w_len") > 0
    return judged.select(*by, "id", "w_len", "w_sum", "z", *[F.when(known, F.col(p)).alias(p) for p in ("p_high", "p_low")])


def stand_permutation_p(spark: SparkSession, folder: str) -> DataFrame:
    """How often randomly dealt waiting anomalies would give a stand's neighbourhood so high or low a total."""
    edges = stand_links(spark, folder).select("band", F.col("stand_id").alias("id"), "neighbour_id")
    judged = neighbourhood_permutation_p(_sites(spark, folder), edges, by=("band",))
    return judged.select("band", F.col("id").alias("stand_id"), "w_len", "z", "p_high", "p_low")


def stand_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of neighbour lists per stand and band: repeats, self links, unknown stands and one-way links."""
    links = stand_links(spark, folder)
    known = taxi_stands(spark, folder).select(F.col("stand_id").alias("known_id"))
    counts = links.groupBy("stand_id", "band").agg(
        F.count(F.lit(1)).alias("links"),
        F.countDistinct("neighbour_id").alias("distinct_neighbours"),
        F.max((F.col("neighbour_id") == F.col("stand_id")).cast("int")).alias("self_flag"),
    )
    pairs = links.select("stand_id", "band", "neighbour_id").distinct()
    back = links.select(
        F.col("neighbour_id").alias("stand_id"), "band", F.col("stand_id").alias("neighbour_id")
    ).distinct().withColumn("linked_back", F.lit(True))
    flagged = (
        pairs.join(known, pairs.neighbour_id == known.known_id, "left")
        .join(back, ["stand_id", "band", "neighbour_id"], "left")
    )
    is_known = F.col("known_id").isNotNull()
    per = flagged.groupBy("stand_id", "band").agg(
        F.count(F.when(~is_known, 1)).alias("dangling"),
        F.count(F.when(
            is_known & (F.col("neighbour_id") != F.col("stand_id")) & F.col("linked_back").isNull(), 1
        )).alias("one_way"),
    )
    stand_known = known.select(F.col("known_id").alias("stand_id"), F.lit(True).alias("known_stand"))
    return counts.join(per, ["stand_id", "band"]).join(stand_known, "stand_id", "left").select(
        "stand_id", "band", "links", "distinct_neighbours",
        (F.col("links") - F.col("distinct_neighbours")).alias("repeated_links"),
        (F.col("self_flag") == 1).alias("has_self"),
        "dangling", "one_way",
        F.coalesce("known_stand", F.lit(False)).alias("known_stand"),
    )
