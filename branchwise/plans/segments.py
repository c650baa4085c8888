"""Customers divided into five groups of similar balance and activity.

The groups come from k-means over four figures of each customer, on a logarithmic scale
and standardised. Customers with equal figures are one weighted point, so the many
inactive ones cost little. Every start runs over all customers, and the best division stays.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.plans.overviews import customer_profile
from branchwise.session import fresh_dir
from branchwise.sources.layers import read_table, replace_table

FIGURES = ("accounts", "balance_total", "transactions", "amount_total")
SEGMENTS = 5
# k-means can settle on a poor division; the best of this many starts comes close to the smallest distances.
STARTS = 8


def scaled_figures(profiles: DataFrame) -> DataFrame:
    """``customer_id`` and its figures as ln(1 + v), with mean 0 and standard deviation 1 over all customers.

    Negative and missing figures count as 0. A figure that never varies is 0 throughout.
    """
    logs = profiles.select("customer_id", *[
        F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(c) for c in FIGURES])
    spread = logs.agg(*[f(c).alias(f"{name}_{c}") for c in FIGURES
                        for name, f in (("mean", F.avg), ("sd", F.stddev_pop), ("low", F.min), ("high", F.max))]).first()

    def scaled(c: str):
        if spread[f"low_{c}"] == spread[f"high_{c}"]:
            return F.lit(0.0)
        return (F.col(c) - F.lit(spread[f"mean_{c}"])) / F.lit(spread[f"sd_{c}"])

    return logs.select("customer_id", *[scaled(c).alias(c) for c in FIGURES])


def segments(points: DataFrame) -> DataFrame:
    """The ``segment`` (1 to 5) of each customer in ``points`` (``customer_id`` and scaled figures).

    Segments are numbered by their average of the four figures, the least active first. With
    fewer than five different points, each is a segment of its own.
    """
    vectors = VectorAssembler(inputCols=list(FIGURES), outputCol="point")
    different = points.groupBy(*FIGURES).agg(F.count(F.lit(1)).cast("double").alias("customers"))
    weighted = vectors.transform(different).persist()
    try:
        few = weighted.select(F.array(*FIGURES).alias("point")).take(SEGMENTS + 1)
        if len(few) <= SEGMENTS:
            own = sorted((r.point for r in few), key=lambda p: (sum(p), p))
            known = F.array(*[F.array(*map(F.lit, p)) for p in own]).cast("array<array<double>>")
            return points.select("customer_id", F.array_position(known, F.array(*FIGURES)).cast("int").alias("segment"))
        models = []
        for seed in range(STARTS):
            # As many steps as segments find enough centres even where one customer lies far from all others.
            mode = "random" if seed % 2 else "k-means||"
            model = KMeans(k=SEGMENTS, featuresCol="point", weightCol="customers", initMode=mode, seed=seed,
                           initSteps=SEGMENTS, maxIter=40, tol=1e-3).fit(weighted)
            used = sum(size > 0 for size in model.summary.clusterSizes)
            models.append((-used, model.summary.trainingCost, seed, model))
        best = min(models, key=lambda m: m[:3])[3]
    finally:
        weighted.unpersist()
    centres = best.clusterCenters()
    by_activity = sorted(range(len(centres)), key=lambda i: (centres[i].mean(), i))
    number = F.array(*[F.lit(by_activity.index(i) + 1) for i in range(len(centres))])
    placed = best.setPredictionCol("centre").transform(vectors.transform(points))
    return placed.select("customer_id", F.get(number, F.col("centre")).alias("segment"))


def describe_segments(profiles: DataFrame, placed: DataFrame) -> DataFrame:
    """Size and average figures of each segment."""
    return profiles.join(placed, "customer_id").groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), *[F.avg(c).alias(f"avg_{c}") for c in FIGURES])


def store_segments(spark: SparkSession, profiles: DataFrame, folder: str) -> None:
    """Write ``customer_profile``, ``customer_segments`` and ``segment_descriptions`` to a new ``folder``."""
    replace_table(profiles, folder, "customer_profile")
    profiles = read_table(spark, folder, "customer_profile")
    replace_table(segments(scaled_figures(profiles)), folder, "customer_segments")
    replace_table(describe_segments(profiles, read_table(spark, folder, "customer_segments")), folder, "segment_descriptions")


def customer_segments(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Divide all customers into segments, store these with their descriptions, and return them."""
    folder = fresh_dir(spark, "customer-segments")
    store_segments(spark, customer_profile(spark, bronze_dir), folder)
    return read_table(spark, folder, "customer_segments")
