"""Deleting repeated lines against a search through all earlier lines."""

import hashlib
import random
import time

import pytest

from branchwise.llm.line_dedup import delete_runs, lines_left, remove_repeated_lines, repeated_runs


def brute_force(texts):
    """A line goes if it begins or ends a pair of lines seen before, or is a passage seen before."""
    seen, out = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = text.split("\n") if text else []
        gone = set()
        for i, line in enumerate(lines):
            for run in [lines[i : i + 2]] * (i + 1 < len(lines)) + [[line]] * (len(line.split()) >= 50):
                if tuple(run) in seen:
                    gone |= set(range(i, i + len(run)))
                seen.add(tuple(run))
        left = [line for i, line in enumerate(lines) if i not in gone]
        kept = "\n".join(left) if left or not gone else None
        out[doc_id] = (len(gone), (kept if lines else text))
    return out


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    passages = [" ".join(str(draw.random()) for _ in range(50)) for _ in range(4)]
    # Few different lines, so runs of all lengths repeat, inside documents too.
    pool = ["", "a", "b b", "c", "é", *(f"line {i}" for i in range(60))]
    out = {i: "\n".join(draw.choices([*pool, *pool, *passages], k=draw.randint(1, 12))) for i in range(150)}
    return out | {200: out[3], 201: "", 202: None, 203: "\n", 204: "\n".join(["x"] * 9), 205: passages[0]}


def test_equals_brute_force(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.n_removed, r.kept_sha256) for r in remove_repeated_lines(docs).collect()}
    digest = lambda t: None if t is None else hashlib.sha256(t.encode()).hexdigest()
    assert found == {i: (n, digest(text)) for i, (n, text) in brute_force(texts).items()}


def test_columns_may_have_any_name(spark, texts):
    docs = spark.createDataFrame(
        [(i, t, "own", i, "d") for i, t in texts.items()], "doc_id long, text string, text_left string, gone long, `a.b` string")
    left = delete_runs(docs, repeated_runs(docs))
    assert left.columns == docs.columns
    expected = {i: text for i, (n, text) in brute_force(texts).items() if text is not None or not n}
    assert {r.doc_id: r.text for r in left.collect()} == expected
    assert {(r.text_left, r.gone == r.doc_id, r["a.b"]) for r in left.collect()} == {("own", True, "d")}


def test_texts_are_cut_once(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    plan = delete_runs(docs, repeated_runs(docs))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_time_grows_with_the_lines():
    def seconds(n):
        text = "\n".join(map(str, range(n)))
        runs = [{"first_line": i, "n_lines": 2} for i in range(0, n, 4)]
        start = time.process_time()
        assert len(lines_left(text, runs).split("\n")) == n // 2
        return time.process_time() - start

    seconds(1000)
    assert seconds(800_000) < 20 * max(seconds(200_000), 0.01)
