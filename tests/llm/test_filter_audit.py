"""The audit of filter orders against applying the filters one after the other."""

from itertools import permutations

from branchwise.llm.filter_audit import every_order, failure_counts

PLAIN = " ".join(f"w{i}" for i in range(250))


def failures(text, repeated):
    """The filters' conditions, written out a second time."""
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": repeated,
    }


def brute_force(docs, labels):
    marks = {i: (q, t) for i, q, t in labels}
    rows = []
    for i, text, lang, _ in docs:
        text = text or ""
        fails = failures(text, any(j < i and (other or "") == text for j, other, _, _ in docs))
        rows.append((lang or "", fails, *marks.get(i, (0, 0))))
    out = {}
    for part in {r[0] for r in rows}:
        own, shapley = [r for r in rows if r[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [r for r in left if r[1][f]]
                left = [r for r in left if not r[1][f]]
                shapley[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(r[1][f] for r in own) - len(gone),
                    sum(r[1][f] and sum(r[1].values()) == 1 for r in own),
                    sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone)]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(shapley[order[step - 1]])
    return out


def audited(spark, docs, labels):
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, failed string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    rows = every_order(failure_counts(docs, labels)).collect()
    found = {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost,
                                                r.toxic_lost, r.shapley] for r in rows}
    assert len(found) == len(rows)
    return found


def test_equals_filters_applied_one_after_the_other(spark):
    # Made-up texts; the fourth column only has a name that the operator also uses.
    docs = [
        (1, PLAIN, "en", "x"), (2, PLAIN, "de", "x"), (3, PLAIN, "en", None), (4, None, "en", "x"), (5, "", None, "x"),
        (6, "same " * 300, "en", "x"), (7, PLAIN + " #", "en", "x"), (8, "LOUD " * 250, "fr", "x"),
        (9, PLAIN.upper() + " 100%", "de", "x"), (10, " ".join("ab" * 200), "de", "x"),
        (11, "a\tb\x0bc\r\nd " * 60, "en", "x"), (12, PLAIN, "fr", "x"), (13, " ÄÖÜ " * 80, "", "x"),
        (14, " ".join(str(i) for i in range(100_000)), "en", "x"),
    ]
    labels = [(1, 1, 0), (2, 1, 1), (3, 0, 1), (6, 1, 0), (8, 0, 1), (12, 1, None), (99, 1, 1)]
    assert audited(spark, docs, labels) == brute_force(docs, [(i, q, t or 0) for i, q, t in labels])


def test_no_documents_give_no_rows(spark):
    assert audited(spark, [], []) == {}


def test_each_order_ends_with_the_same_documents(spark):
    docs = [(i, PLAIN + (" |" if i % 3 else "") + str(i % 4), "en", None) for i in range(40)]
    found = audited(spark, docs, [])
    assert len({v[0] for (_, _, step), v in found.items() if step == 5}) == 1
