"""Benchmark items inside documents, found by MinHash containment and checked exactly.

A test item is short and a document may be very long, so their resemblance is tiny
even when the item is there word for word. The search therefore asks how much of the
item lies in the document. An item's sketch is its smallest shingle hashes; every
shingle of every document is looked up among the sketches. How many of them must
turn up depends on the item's size class: a short item's sketch is the whole item, a
long item's a sample. Pairs that pass are compared shingle by shingle.

Everything is built from SQL functions; no Python runs on the executors.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm.corpus import read_documents, stored, texts
from branchwise.sources.layers import read_table

WORDS = 5
CONTAINMENT = 0.8
SKETCH = 16
#: Chance that the search misses an item of which exactly the asked share is in a document.
MISS = 1e-6


def needed_hits(size: int, containment: float = CONTAINMENT, sketch: int = SKETCH, miss: float = MISS) -> int:
    """Sketch hashes that an item of ``size`` shingles must have in a document to be compared."""
    present, drawn = -int(-containment * size // 1), min(size, sketch)
    chance, hits = 0.0, 0
    while hits < drawn:
        chance += comb(present, hits) * comb(size - present, drawn - hits) / comb(size, drawn)
        if chance > miss:
            break
        hits += 1
    return max(1, hits)


def _needed_by_class(containment: float) -> Column:
    """Needed hits for each size class: class c holds the items of 2**c up to 2**(c+1) - 1 shingles."""
    classes = [min(needed_hits(n, containment) for n in {2**c, (3 * 2**c) // 2, 2 ** (c + 1) - 1}) for c in range(16)]
    return F.element_at(F.array(*map(F.lit, classes)), F.least(F.floor(F.log2("n_item")), F.lit(15)).cast("int") + 1)


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: Column, length: Column, make) -> Column:
    """``make`` of each run of ``length`` words."""
    starts = F.sequence(F.lit(1), F.size(words) - length + 1)
    return F.when(F.size(words) >= length, F.transform(starts, lambda i: make(F.slice(words, i, length)))).otherwise(F.array())


def contaminated(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, least_words: int = 1) -> DataFrame:
    """Documents that hold at least ``containment`` of a test item's five-word shingles.

    ``items`` has ``item_id`` and ``text``. One row per document and item:
    ``doc_id``, ``item_id``, ``n_item`` (distinct shingles of the item),
    ``n_shared`` (those in the document) and ``containment``. Case, punctuation and
    white space don't matter. An item of fewer than five words is one shingle of its own
    length, found wherever these words follow each other. Items under ``least_words``
    words are left out, and so are those without words. Null texts count as
    empty; rows repeated with one id count as one document that has the better match.
    """
    item_words = items.select("item_id", words_of(F.coalesce("text", F.lit(""))).alias("words")).where(
        F.size("words") >= max(1, least_words)).withColumn("length", F.least(F.size("words"), F.lit(WORDS)))
    item_sets = item_words.select("item_id", "length", F.array_distinct(
        _shingles(F.col("words"), F.col("length"), lambda s: F.array_join(s, " "))).alias("item_set"))
    item_sets = stored(item_sets.withColumn("n_item", F.size("item_set")), "item-shingles")
    hashed = F.array_sort(F.transform("item_set", lambda s: F.xxhash64(F.split(s, " "))))
    sketches = stored(
        item_sets.select("item_id", "n_item", _needed_by_class(containment).alias("needed"),
                         F.explode(F.slice(hashed, 1, SKETCH)).alias("shingle")),
        "item-sketches",
    )
    # At most five lengths; documents are cut only into those that some item has.
    lengths = sorted(r.length for r in item_sets.select("length").distinct().collect())

    doc_words = texts(docs).select("doc_id", words_of(F.col("text")).alias("words"))
    runs = [_shingles(F.col("words"), F.lit(n), F.xxhash64) for n in lengths or [WORDS]]
    shingles = doc_words.select("doc_id", F.explode(F.concat(*runs) if len(runs) > 1 else runs[0]).alias("shingle"))
    pairs = (
        shingles.join(sketches, "shingle")
        .groupBy("doc_id", "item_id", "needed", "shingle").agg(F.count(F.lit(1)).alias("times"))
        .groupBy("doc_id", "item_id", "needed").agg(F.count(F.lit(1)).alias("hits"))
        .where("hits >= needed")
        .select(F.col("doc_id").alias("found_id"), "item_id")
    )
    pairs = stored(pairs, "contamination-candidates")

    compared = (
        doc_words.join(pairs, F.col("doc_id").eqNullSafe(F.col("found_id")))
        .join(item_sets, "item_id")
        .select("doc_id", "item_id", "n_item", F.size(F.array_intersect(
            "item_set", _shingles(F.col("words"), F.col("length"), lambda s: F.array_join(s, " ")))).alias("n_shared"))
    )
    return (
        compared.groupBy("doc_id", "item_id", "n_item").agg(F.max("n_shared").alias("n_shared"))
        .withColumn("containment", F.col("n_shared") / F.col("n_item"))
        .where(F.col("containment") >= containment)
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in any document."""
    return contaminated(read_documents(spark, folder), read_table(spark, folder, "benchmark"))
