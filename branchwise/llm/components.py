"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from branchwise.llm.corpus import stored


def _hang_on_least(edges: DataFrame) -> DataFrame:
    """Link all the ``other`` of each ``node``, itself among them, to the least of them."""
    least = edges.groupBy("node").agg(F.min("other").alias("low"))
    return edges.join(least, "node").where("other > low").select(F.col("other").alias("high"), "low")


def _seen_from(edges: DataFrame, *ends: tuple[str, str]) -> DataFrame:
    """Each edge once for each of ``ends`` (``node``, ``other``)."""
    views = [F.struct(F.col(node).alias("node"), F.col(other).alias("other")) for node, other in ends]
    return edges.select(F.explode(F.array(*views)).alias("e")).select("e.*")


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the least id it reaches) for each id in ``links`` (``a``, ``b``).

    Each round hangs all neighbours of a node on the least of them, first for the
    larger neighbours and then for the smaller ones, so paths shrink fast. It ends
    when every node hangs on a least one directly. Ids without links are left out.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    before = None
    while True:
        own = ("high", "high")
        wide = _hang_on_least(_seen_from(edges, own, ("low", "low"), ("high", "low"), ("low", "high")))
        close = _hang_on_least(_seen_from(wide, own, ("high", "low"))).distinct()
        seen = Observation()
        edges = stored(close.observe(
            seen, F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")).alias("sum")
        ), "components")
        if seen.get == before:
            break
        before = seen.get
    roots = edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(roots)
