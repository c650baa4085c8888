"""Benchmark items of every length against a search through all documents."""

import random

from branchwise.llm.decontamination import contaminated


def shingles(words, length):
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}


def test_equals_brute_force_for_all_lengths(spark):
    draw = random.Random(9)
    some = lambda n: [f"v{draw.randint(0, 60)}" for _ in range(n)]
    items = {i: some(draw.choice([1, 2, 3, 4, 5, 6, 9, 14, 40])) for i in range(70)}
    docs = {i: some(draw.randint(0, 30)) for i in range(120)}
    for i in range(120, 200):  # documents that hold an item, changed in places
        inside = list(items[draw.randrange(70)])
        if len(inside) > 8:
            inside[draw.choice([0, -1, 5])] = "changed"
        docs[i] = some(draw.randint(0, 40)) + inside + some(draw.randint(0, 40))
    expected = {}
    for j, item in items.items():
        own = shingles(item, min(5, len(item)))
        for i, words in docs.items():
            shared = len(own & shingles(words, min(5, len(item)))) / len(own)
            if shared >= 0.8:
                expected[i, j] = shared
    doc_rows = spark.createDataFrame([(i, " ".join(w).upper() + "!") for i, w in docs.items()], "doc_id long, text string")
    item_rows = spark.createDataFrame([(j, ", ".join(w)) for j, w in items.items()] + [(99, None), (98, "?")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in contaminated(doc_rows, item_rows).collect()}
    assert found == expected and len({j for _, j in found if len(items[j]) > 8}) > 5
    longer = {(r.doc_id, r.item_id) for r in contaminated(doc_rows, item_rows, least_words=5).collect()}
    assert longer == {(i, j) for i, j in expected if len(items[j]) >= 5}
    assert contaminated(doc_rows.limit(0), item_rows).isEmpty() and contaminated(doc_rows, item_rows.limit(0)).isEmpty()


def test_a_short_item_in_a_long_document(spark):
    draw = random.Random(2)
    words = [f"v{draw.randint(0, 9000)}" for _ in range(10_000)]
    docs = spark.createDataFrame([(1, " ".join([*words[:7000], "three", "odd", "words", *words[7000:]])), (2, " ".join(words))], "doc_id long, text string")
    items = spark.createDataFrame([(5, "Three odd words?")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()] == [(1, 5)]
