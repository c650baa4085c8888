"""Near-duplicate documents by MinHash, with sequential Bayesian checks before exact ones.

Texts with equal shingle sets form a class, and one document stands for it. Each
class has a MinHash signature; classes that agree in a band of it are candidates. A
pair's signatures are compared batch by batch: as soon as the agreement so far makes
it too unlikely that the pair is similar enough, the pair is dropped. The others are
compared on their full shingle sets.

A bucket of candidates is never expanded into pairs of rows. Its members are compared
with one of them first, which links most copies at once. Where members stay apart, the
buckets that share documents form a cluster. A cluster is cut into blocks of bounded
size, and each task compares two blocks in memory, leaving out what is linked already.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm.components import components
from branchwise.llm.corpus import read_documents, stored, texts
from branchwise.llm.words import mix, shingle_set

#: A pair of similarity 0.80 meets in no band with a chance of 5e-7, one of 0.85 with 1e-10.
BANDS, ROWS = 48, 6
HASHES = BANDS * ROWS
#: Hashes that are compared between two looks at the posterior.
BATCH = 32
#: Shingles and signature values that a block of a cluster holds, about.
BLOCK = 2**19
#: Chance at which a similar pair may be dropped by one look.
MISS = 1e-6

_draw = np.random.default_rng(5)
_FLIP = _draw.integers(0, 2**32, HASHES, dtype=np.uint32)
_TIMES = _draw.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set of shingles."""
    out = np.full(HASHES, 2**32 - 1, np.uint32)
    low = shingles.astype(np.uint32)
    for i in range(0, len(low), 1024):
        np.minimum(out, ((low[i : i + 1024, None] ^ _FLIP) * _TIMES).min(0), out=out)
    return out


def least_matches(compared: int, similarity: float, miss: float = MISS) -> int:
    """Fewest equal hashes of ``compared`` with which a pair may still reach ``similarity``.

    With every similarity equally likely beforehand, the chance that it is at least s
    after m of n hashes agreed is that of at most m successes in n + 1 draws at s.
    """
    chance = 0.0
    for m in range(compared + 1):
        chance += comb(compared + 1, m) * similarity**m * (1 - similarity) ** (compared + 1 - m)
        if chance > miss:
            return m
    return compared


def least_bands(similarity: float, miss: float = MISS) -> int:
    """Fewest bands in which signatures of a pair of this similarity agree, but for a chance of ``miss``."""
    band, chance = similarity**ROWS, 0.0
    for n in range(BANDS + 1):
        chance += comb(BANDS, n) * band**n * (1 - band) ** (BANDS - n)
        if chance > miss:
            return max(1, n)
    return BANDS


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document: size of its shingle set, two 64-bit digests of the set, and its signature."""

    @F.pandas_udf("n_shingles long, set_a long, set_b long, signature array<int>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                own = shingle_set(text, words)
                # Sums don't depend on order, so equal sets have equal digests.
                a, b = (int(x.sum(dtype=np.uint64).astype(np.int64)) for x in (own, mix(own + np.uint64(1))))
                rows.append((len(own), a, b, signature(own).view(np.int32)))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "signature"])

    return texts(docs).select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*")


def _shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    @F.pandas_udf("array<long>")
    def shingles(batch: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, words).view(np.int64) for t in batch], dtype=object)

    return texts(docs).select("doc_id", shingles("text").alias("shingles"))


def _similar(pairs: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets have a Jaccard similarity of ``percent`` or more."""

    def both(rows: DataFrame, values: DataFrame, name: str) -> DataFrame:
        for side in ("a", "b"):
            rows = rows.join(values.select(F.col("doc_id").alias(side), F.col(name).alias(f"{name}_{side}")), side)
        return rows

    def agreeing(start: int) -> Column:
        a, b = (F.slice(f"signature_{side}", start + 1, BATCH) for side in ("a", "b"))
        return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))

    left = both(pairs, signatures, "signature").withColumn("matches", F.lit(0))
    for start in range(0, HASHES, BATCH):
        left = left.withColumn("matches", F.col("matches") + agreeing(start))
        left = left.where(F.col("matches") >= least_matches(start + BATCH, percent / 100))
    exact = both(left.select("a", "b"), sets, "shingles")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - shared
    return exact.where(100 * shared >= percent * union).select("a", "b")


def _linked_to_lead(buckets: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Similar pairs (``a``, ``b``) of a bucket's ``lead`` and its other members."""
    pairs = (
        buckets.where("id != lead").groupBy(F.least("id", "lead").alias("a"), F.greatest("id", "lead").alias("b"))
        .agg(F.count(F.lit(1)).alias("bands")).where(F.col("bands") >= least_bands(percent / 100)).select("a", "b")
    )
    return _similar(stored(pairs, "candidate-pairs"), signatures, sets, percent)


def links_between(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Similar pairs (``a``, ``b``) that join the components of ``rows``, but none that joins what others have joined.

    Rows that are ``own`` are compared with those that are ``other``. Two rows that are
    both ``rest`` meet twice, here or in another task, and are compared once.
    """
    least = {n: least_matches(n, percent / 100) for n in range(BATCH, HASHES + 1, BATCH)}
    ids, size, rest = (rows[c].to_numpy() for c in ("id", "n_shingles", "rest"))
    group = pd.factorize(rows["component"])[0]
    signatures = np.stack(rows["signature"])
    codes, values = pd.factorize(np.concatenate(rows["shingles"].to_list()))
    sets = np.split(codes, size.cumsum()[:-1])
    marked = np.zeros(len(values), bool)
    others, links = np.flatnonzero(rows["other"]), []
    for i in np.flatnonzero(rows["own"]):
        near = others[(group[others] != group[i]) & ~(rest[others] & (ids[others] < ids[i]))]
        near = near[100 * np.minimum(size[near], size[i]) >= percent * np.maximum(size[near], size[i])]
        matches = np.zeros(len(near), int)
        for start in range(0, HASHES, BATCH):
            batch = slice(start, start + BATCH)
            matches += (signatures[near, batch] == signatures[i, batch]).sum(1)
            likely = matches >= least[start + BATCH]
            near, matches = near[likely], matches[likely]
        marked[sets[i]] = True
        for j in near:
            if group[j] != group[i]:
                shared = np.count_nonzero(marked[sets[j]])
                if 100 * shared >= percent * (size[i] + size[j] - shared):
                    links.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        marked[sets[i]] = False
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _linked_in_clusters(members: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between components of each cluster of ``members`` (``id``, ``cluster``, ``component``).

    A cluster's largest component needs no comparison with itself: only the rest is
    compared with all. Each is cut into blocks, and a task takes one block of either.
    """
    rows = members.join(signatures.withColumnRenamed("doc_id", "id"), "id")
    weight = F.col("n_shingles") + HASHES
    parts = rows.groupBy("cluster", "component").agg(F.sum(weight).alias("weight"))
    clusters = parts.groupBy("cluster").agg(F.max(F.struct("weight", "component")).alias("main"), F.sum("weight").alias("weight"))
    blocks = lambda amount: F.ceil(amount / BLOCK).cast("int")
    clusters = clusters.where("weight > main.weight").select(
        "cluster", F.col("main.component").alias("main"),
        blocks(F.col("weight") - F.col("main.weight")).alias("rest_blocks"), blocks(F.col("weight")).alias("all_blocks"),
    )
    place = lambda seed, count: F.pmod(F.xxhash64(F.lit(seed), "id"), F.col(count)).cast("int")
    rows = rows.join(clusters, "cluster").select(
        "*", (F.col("component") != F.col("main")).alias("rest"),
        place(1, "rest_blocks").alias("rest_block"), place(2, "all_blocks").alias("all_block"),
    )
    upto = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    with_all = F.transform(upto("all_blocks"), lambda j: F.struct(F.col("rest_block").alias("i"), j.alias("j")))
    with_rest = F.transform(upto("rest_blocks"), lambda i: F.struct(i.alias("i"), F.col("all_block").alias("j")))
    task = F.explode(F.when(F.col("rest"), F.array_union(with_all, with_rest)).otherwise(with_rest))
    rows = rows.join(sets.withColumnRenamed("doc_id", "id"), "id").withColumn("task", task).select(
        "cluster", "task.i", "task.j", "id", "component", "n_shingles", "signature", "shingles", "rest",
        (F.col("rest") & (F.col("rest_block") == F.col("task.i"))).alias("own"),
        (F.col("all_block") == F.col("task.j")).alias("other"),
    )
    return rows.groupBy("cluster", "i", "j").applyInPandas(lambda block: links_between(block, percent), "a long, b long")


def _labels(buckets: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components (``id``, ``component``) of the similar pairs inside ``buckets`` (``bucket``, ``id``, ``lead``)."""
    links = stored(_linked_to_lead(buckets, signatures, sets, percent), "similar-pairs")
    labels = components(links)
    members = buckets.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    shared = buckets.join(apart, "bucket", "left_semi").select(F.col("id").alias("a"), F.col("lead").alias("b")).distinct()
    clusters = components(stored(shared, "clusters-apart")).withColumnRenamed("component", "cluster")
    members = clusters.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    more = stored(_linked_in_clusters(stored(members, "cluster-members"), signatures, sets, percent), "similar-in-clusters")
    return components(links.union(more))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with its group of near duplicates.

    Two documents are linked if the Jaccard similarity of their sets of ``words``-word
    shingles (A-Z in lower case) is ``percent`` or more. Columns: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over links) and
    ``kept`` (whether it is that document). A text of fewer words is one shingle; a null
    text or one without words has none and is linked with nothing. Rows repeated with one
    ``doc_id`` share its group; rows without an id are never linked and stay.
    """
    sketches = stored(_sketches(docs, words), "minhash-signatures")
    whole = ["n_shingles", "set_a", "set_b"]
    classes = sketches.where("n_shingles > 0").groupBy(*whole).agg(F.min("doc_id").alias("class_id"))
    members = stored(
        sketches.select("doc_id", *whole).join(classes, whole, "left").select("doc_id", "n_shingles", "class_id"), "equal-sets"
    )
    signatures = sketches.join(
        members.where("doc_id = class_id").select("doc_id").distinct(), "doc_id", "left_semi"
    ).where("n_shingles > 0").select("doc_id", "n_shingles", "signature").dropDuplicates(["doc_id"])
    band = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.slice("signature", i * ROWS + 1, ROWS))
    )
    banded = signatures.select(F.col("doc_id").alias("id"), F.explode(band).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = stored(banded.join(shared, "bucket"), "candidate-buckets")
    # The text that the others vary shares most buckets with them, so it leads and links most at once.
    weights = buckets.groupBy("id").agg(F.sum("n").alias("weight"))
    leads = buckets.join(weights, "id").groupBy("bucket").agg(F.max(F.struct("weight", "id"))["id"].alias("lead"))
    buckets = stored(buckets.select("bucket", "id").join(leads, "bucket"), "led-buckets")

    candidates = stored(buckets.select(F.col("id").alias("doc_id")).distinct(), "candidate-documents")
    sets = stored(_shingle_sets(docs.join(candidates, "doc_id", "left_semi"), words).dropDuplicates(["doc_id"]), "shingle-sets")
    labels = _labels(buckets, stored(signatures.join(candidates, "doc_id", "left_semi"), "candidate-signatures"), sets, percent)

    members = members.join(labels.withColumnRenamed("id", "class_id"), "class_id", "left")
    component = F.coalesce("component", "class_id")
    return members.select("doc_id", "n_shingles", F.coalesce(component, "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")) | F.col("doc_id").isNull()
    )


def near_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_documents(spark, folder), words=3, percent=85)
