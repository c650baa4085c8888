"""Ranked search against scoring every document for every item."""

import math
import random
import re

import numpy as np
import pytest

from branchwise.llm import ranked_search
from branchwise.llm.ranked_search import DOC_FAN, ITEM_FAN, Hits, Vectors, best_documents, hierarchy, search, terms


def brute_force(docs, items, k=10):
    def split(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in found]

    split_docs = [(i, split(text)) for i, text in docs]
    total, length = sum(bool(d) for _, d in split_docs), sum(len(d) for _, d in split_docs)
    out = set()
    for item_id, text in set(items):
        scored = []
        for doc_id, found in split_docs:
            score = 0
            for term in split(text):
                holding, tf = sum(term in d for _, d in split_docs), found.count(term)
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * holding + 1)))
                longer = 100 - 75 + (75 * len(found) * total) // length if length else 0
                score += weight * ((1_000_000_000 * tf) // (1000 * tf + 8 * longer)) if tf else 0
            if score > 0:
                scored.append((-score, doc_id))
        out |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)}
    return out


def found(spark, docs, items, k=10):
    docs = spark.createDataFrame([(i, text, "x") for i, text in docs], "doc_id long, text string, score string").repartition(3)
    rows = best_documents(docs, spark.createDataFrame(items, "item_id long, text string"), k).collect()
    assert len({(r.item_id, r["rank"]) for r in rows}) == len(rows)
    return {(r.item_id, r["rank"], r.doc_id, r.score) for r in rows}


def made_up(seed, n_docs, n_items):
    rng = random.Random(seed)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)]
    docs = [(i, " ".join(rng.choices(words, k=int(rng.paretovariate(0.6)) % 300))) for i in range(n_docs)]
    return docs, [(i, " ".join(rng.choices(words, k=rng.randrange(1, 25)))) for i in range(n_items)]


def test_equals_brute_force(spark):
    docs, items = made_up(1, 300, 30)
    docs += [(i + 1000, docs[i][1]) for i in range(0, 300, 4)]  # equal scores
    assert found(spark, docs, items) == brute_force(docs, items)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "?!"), (4, "Ä ä A a É1-x"), (5, "a " * 50_000), (6, "\x00a\x7fB"), (7, "zz" * 9000)]
    items = [(1, None), (2, "..."), (3, "a"), (3, "a"), (4, "Ä b A"), (5, "absent"), (6, "x " * 30), (None, "b")]
    assert found(spark, docs, items) == brute_force(docs, items)


def test_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 100)
    docs, items = made_up(2, 60, 12)
    assert found(spark, docs, items, k=3) == brute_force(docs, items, k=3)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")]) == set()
    assert found(spark, [(1, "a")], []) == set()


def test_terms_split_at_ascii_signs_only():
    assert terms("It's 3,5 ÉCOLE_x\u00a0y") == [b"it", b"s", b"3", b"5", "École".encode(), b"x\xc2\xa0y"]


@pytest.mark.parametrize("seed", range(5))
def test_pruning_skips_pairs_but_no_hit(seed):
    rng = np.random.default_rng(seed)

    def vectors(count, size):
        rows = [np.unique(rng.integers(0, 400, size)) for _ in range(count)]
        starts = np.append(0, np.cumsum([len(r) for r in rows]))
        return Vectors(starts, np.concatenate(rows), rng.integers(1, 1000, starts[-1]))

    items, docs = vectors(40, 5), vectors(1500, 8)
    hits = Hits(40, 3)
    search(hierarchy(items, ITEM_FAN), hierarchy(docs, DOC_FAN), np.arange(1500), 400, hits)
    for i in range(40):
        dense = np.zeros(400, np.int64)
        own = slice(items.starts[i], items.starts[i + 1])
        dense[items.terms[own]] = items.values[own]
        scores = docs.times(dense, np.arange(1500))
        best = [d for d in np.lexsort((np.arange(1500), -scores))[:3] if scores[d] > 0]
        assert hits.ids[i].tolist() == best and hits.scores[i].tolist() == scores[best].tolist()
