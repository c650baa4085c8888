"""The documents that best match each of a set of query texts, by an exact BM25 score in whole numbers.

Two hierarchies meet in each task, one over the query items and one over its documents. Every
node holds the largest value of each term below it, so the product of two nodes bounds all scores
between their members. Where that bound is under the weakest score that still counts for any item
of the node, the whole batch of pairs is left out, and no hit is lost.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchwise.llm.corpus import read_documents, stored, texts
from branchwise.sources.layers import read_table

#: Bytes of item text that are searched for at once; more items take further passes over the documents.
BLOCK_BYTES = 4 << 20
#: Children of a node, in the hierarchies of the items and of the documents.
ITEM_FAN, DOC_FAN = 8, 8
LEVELS = 3

_TERM = set(b"0123456789abcdefghijklmnopqrstuvwxyz") | set(range(0x80, 0x100))
#: Reads A-Z as a-z and every byte that is in no term as a space.
TERM_BYTES = bytes(b if b in _TERM else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def terms(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.encode().translate(TERM_BYTES).split()


@dataclass
class Vectors:
    """Sparse rows of whole numbers: row i has ``values`` for ``terms`` from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def places(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the entries of ``rows``, one row after the other, and where each row begins among them."""
        sizes = self.starts[rows + 1] - self.starts[rows]
        begins = np.cumsum(sizes) - sizes
        return np.repeat(self.starts[rows] - begins, sizes) + np.arange(sizes.sum()), begins

    def take(self, rows: np.ndarray) -> Vectors:
        at, begins = self.places(rows)
        return Vectors(np.append(begins, len(at)), self.terms[at], self.values[at])

    def times(self, dense: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The product of each of ``rows`` with ``dense``. No row may be empty."""
        at, begins = self.places(rows)
        return np.add.reduceat(dense[self.terms[at]] * self.values[at], begins) if len(rows) else np.zeros(0, np.int64)

    def parents(self, fan: int) -> Vectors:
        """One row per ``fan`` rows, with the largest value of each term."""
        node = np.repeat(np.arange(len(self)) // fan, np.diff(self.starts))
        order = np.lexsort((self.terms, node))
        node, term = node[order], self.terms[order]
        first = np.flatnonzero(np.append(True, (node[1:] != node[:-1]) | (term[1:] != term[:-1])))
        starts = np.searchsorted(node[first], np.arange(-(-len(self) // fan) + 1))
        return Vectors(starts, term[first], np.maximum.reduceat(self.values[order], first))


def hierarchy(rows: Vectors, fan: int) -> list[Vectors]:
    levels = [rows]
    while len(levels) < LEVELS:
        levels.append(levels[-1].parents(fan))
    return levels


def alike_together(rows: Vectors, weights: np.ndarray) -> np.ndarray:
    """An order of ``rows`` by their weightiest term, so that neighbours share what raises a score most."""
    worth = weights[rows.terms] * rows.values
    top = np.maximum.reduceat(worth, rows.starts[:-1])
    at = np.flatnonzero(worth == np.repeat(top, np.diff(rows.starts)))
    return np.argsort(rows.terms[at[np.searchsorted(at, rows.starts[:-1])]], kind="stable")


def children(nodes: np.ndarray, fan: int, count: int) -> np.ndarray:
    below = (nodes[:, None] * fan + np.arange(fan)).ravel()
    return below[below < count]


class Hits:
    """The ``k`` best documents of each item so far: highest score first, then lowest ``doc_id``."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.scores = [np.zeros(0, np.int64)] * items
        self.ids = [np.zeros(0, np.int64)] * items
        #: The score that a further document has to reach.
        self.least = np.ones(items, np.int64)

    def add(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids[item], ids), np.append(self.scores[item], scores)
        best = np.lexsort((ids, -scores))[: self.k]
        self.ids[item], self.scores[item] = ids[best], scores[best]
        if len(best) == self.k:
            self.least[item] = scores[best[-1]]


def search(items: list[Vectors], docs: list[Vectors], ids: np.ndarray, n_terms: int, hits: Hits) -> None:
    """Add the documents ``ids``, whose vectors are ``docs[0]``, to the ``hits`` of all items."""

    def visit(level: int, node: int, near: np.ndarray) -> None:
        members = hits.least[node * ITEM_FAN**level : (node + 1) * ITEM_FAN**level]
        dense = np.zeros(n_terms, np.int64)
        own = slice(items[level].starts[node], items[level].starts[node + 1])
        dense[items[level].terms[own]] = items[level].values[own]
        bounds = docs[level].times(dense, near)
        if not level:
            good = bounds >= members[0]
            hits.add(node, ids[near[good]], bounds[good])
            return
        # The most promising nodes come first and raise what the others have to reach.
        order, size = np.argsort(-bounds, kind="stable"), 1
        while len(order):
            some, order, size = order[:size], order[size:], 2 * size
            some = some[bounds[some] >= members.min()]
            if not len(some):
                return
            below = children(near[some], DOC_FAN, len(docs[level - 1]))
            for child in children(np.array([node]), ITEM_FAN, len(items[level - 1])):
                visit(level - 1, child, below)

    for root in range(len(items[-1])):
        visit(LEVELS - 1, root, np.arange(len(docs[-1])))


def document_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (terms with repeats) and the numbers and counts of its terms in ``vocabulary``.

    Documents without any term are left out.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = terms(text)
                known = Counter(map(vocabulary.get, found))
                known.pop(None, None)
                if found:
                    rows.append((doc_id, len(found), list(known), list(known.values())))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "counts"])

    return stored(texts(docs).mapInPandas(count, "doc_id long, n long, terms array<int>, counts array<int>"), "terms")


def _flat(lists: pd.Series) -> np.ndarray:
    return np.concatenate(lists.to_list()).astype(np.int64)


def _search_block(docs: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    counts = [Counter(terms(text)) for text in queries["text"]]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*counts)))}
    found = document_terms(docs, vocabulary)
    total, length = found.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    # At most one row for each term of the items.
    for term, n in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    # Items without terms match nothing.
    asked = [i for i, c in enumerate(counts) if c]
    rows = Vectors(
        np.cumsum([0, *(len(counts[i]) for i in asked)]),
        np.array([vocabulary[t] for i in asked for t in counts[i]], np.int64),
        np.array([n for i in asked for n in counts[i].values()], np.int64),
    )
    rows.values = rows.values * weights[rows.terms]
    order = alike_together(rows, np.ones_like(weights)) if asked else np.zeros(0, np.int64)
    items = hierarchy(rows.take(order), ITEM_FAN) if asked else []
    item_ids = queries["item_id"].iloc[[asked[i] for i in order]].to_numpy()

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hits = Hits(len(item_ids), k)
        for batch in batches:
            batch = batch[batch["terms"].map(len) > 0]
            if not len(batch) or not items:
                continue
            sizes = batch["terms"].map(len).to_numpy()
            tf, n = _flat(batch["counts"]), batch["n"].to_numpy()
            longer = np.repeat(100 - 75 + (75 * n * total) // length, sizes)
            values = (1_000_000_000 * tf) // (1000 * tf + 8 * longer)
            vectors = Vectors(np.append(0, np.cumsum(sizes)), _flat(batch["terms"]), values)
            near = alike_together(vectors, weights)
            search(items, hierarchy(vectors.take(near), DOC_FAN), batch["doc_id"].to_numpy()[near], len(weights), hits)
        yield pd.DataFrame({
            "item": np.repeat(np.arange(len(item_ids)), [len(s) for s in hits.scores]),
            "item_id": np.repeat(item_ids, [len(s) for s in hits.scores]),
            "doc_id": np.concatenate([*hits.ids, np.zeros(0, np.int64)]),
            "score": np.concatenate([*hits.scores, np.zeros(0, np.int64)]),
        })

    # Each task hands on k rows per item at most.
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.mapInPandas(best, "item int, item_id long, doc_id long, score long").withColumn("rank", place).where(
        F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each of ``items`` (``item_id``, ``text``).

    Columns: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``. Equal scores go by ``doc_id``. The
    score is BM25 (k1 0.8, b 0.75) in whole numbers: for each term of the item, repeats included, the
    term's weight times its saturated count in the document. Null texts have no terms; an item without
    terms, or whose terms are in no document, has no rows. Repeated items count once. Rows that repeat
    a ``doc_id`` are ranked each on its own.
    """
    items = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    # The driver holds one block of items at a time.
    parts = [_search_block(docs, items.where(block == i).toPandas(), k) for i in range(blocks)]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def search_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item, out of all documents."""
    return best_documents(read_documents(spark, folder), read_table(spark, folder, "benchmark"))
