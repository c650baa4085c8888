"""Document shards drawn from a weighted tree of regions, racks and shards.

A document descends the tree: at each node every child draws a number from
the hash of (child, document), scaled by the child's weight, and the lowest
draw wins. A child therefore receives documents in proportion to its weight,
and a change of weight moves documents only into or out of the subtree whose
weight changed. A shard added as a region of its own takes documents from
everywhere and moves none between the older shards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchwise.llm.corpus import read_documents, texts

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2
#: Slots are numbered in this many slices of each shard, so no task sorts a whole shard.
SLOT_SLICES = 1024


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_layout(shards: int) -> list[Shard]:
    """``shards`` shards of equal weight, in racks of 4 and regions of 2 racks."""
    per_region = SHARDS_PER_RACK * RACKS_PER_REGION
    return [Shard(f"region{i // per_region}", f"rack{i // SHARDS_PER_RACK}", i) for i in range(shards)]


def with_own_region(layout: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The layout with one more shard, alone in a new region."""
    number = max((s.number for s in layout), default=-1) + 1
    return [*layout, Shard(f"grown{number}", f"grown{number}", number, weight)]


def _children(layout: list[Shard]) -> dict[str, dict[str, float]]:
    """Weights of each node's children; nodes are named by their path."""
    tree: dict[str, dict[str, float]] = {}
    for s in layout:
        path = ["", f"/{s.region}", f"/{s.region}/{s.rack}", str(s.number)]
        for parent, child in zip(path, path[1:], strict=False):
            below = tree.setdefault(parent, {})
            below[child] = below.get(child, 0.0) + s.weight
    return tree


def shard_of(key: Column, layout: list[Shard]) -> Column:
    """The number of the shard that ``key`` falls to."""
    tree = F.create_map(*[
        part
        for parent, below in _children(layout).items()
        for part in (
            F.lit(parent),
            F.array(*[F.struct(F.lit(n).alias("name"), F.lit(w).alias("weight")) for n, w in below.items()]),
        )
    ])

    def draw(child: Column) -> Column:
        # 52 hash bits, moved off 0 and 1, make an exponential draw with rate = weight.
        unit = (F.shiftrightunsigned(F.xxhash64(child["name"], key), 12) + F.lit(0.5)) / F.lit(float(2**52))
        return F.struct((-F.ln(unit) / child["weight"]).alias("draw"), child["name"].alias("name"))

    node = F.lit("")
    for _ in ("region", "rack", "shard"):
        node = F.array_min(F.transform(F.element_at(tree, node), draw))["name"]
    return node.cast("int")


def assign_shards(docs: DataFrame, layout: list[Shard], grown: list[Shard] | None = None) -> DataFrame:
    """One row per document with its shard and its slot in the shard.

    Columns: ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``,
    ``law`` (``key``: the id and the layout alone decide), ``shard``,
    ``slot`` (0 to the shard's row count less 1, without gaps) and
    ``grown_shard`` (the shard under the layout ``grown``, else null). A null
    text counts as empty. Rows with a null or repeated ``doc_id`` go to one
    shard and get slots of their own.
    """
    if not layout:
        raise ValueError("a layout needs at least one shard")
    rows = docs.select("doc_id").select(
        "doc_id",
        shard_of(F.col("doc_id"), layout).alias("shard"),
        F.pmod(F.xxhash64(F.lit("slot"), "doc_id"), F.lit(SLOT_SLICES)).cast("int").alias("slice"),
    )
    counts = rows.groupBy("shard", "slice").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))

    full = texts(docs).select(
        "doc_id",
        (F.octet_length("text") + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        shard_of(F.col("doc_id"), layout).alias("shard"),
        F.pmod(F.xxhash64(F.lit("slot"), "doc_id"), F.lit(SLOT_SLICES)).cast("int").alias("slice"),
        (shard_of(F.col("doc_id"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
    )
    place = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32", "size"))
    return (
        full.withColumn("place", place)
        .join(offsets, ["shard", "slice"])
        .select(
            "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
            (F.col("offset") + F.col("place") - 1).cast("long").alias("slot"), "grown_shard",
        )
    )


def write_shards(docs: DataFrame, layout: list[Shard], path: str) -> None:
    """Write ``docs`` to a new folder, one sub-folder per shard (``shard=<number>``)."""
    if "shard" in docs.columns:
        raise ValueError("documents to be sharded cannot have a column named 'shard'")
    docs.withColumn("shard", shard_of(F.col("doc_id"), layout)).write.partitionBy("shard").parquet(path)


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards, and where they would go with a seventeenth."""
    layout = even_layout(16)
    return assign_shards(read_documents(spark, folder), layout, grown=with_own_region(layout))
