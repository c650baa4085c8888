"""Passages that repeat across documents, found by doubling the window that must repeat.

A window of 13 words can only repeat where the shorter windows inside it repeat. So
short windows come first: each long window names one short window inside it (the one
with the least hash, which is the same wherever the long window stands). Only where
such a short window occurs in two documents are long windows compared at all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm.corpus import read_documents, stored, texts
from branchwise.llm.words import run_hashes, spans, word_hashes

WINDOW = 13


def seeds(words: np.ndarray, window: int) -> np.ndarray:
    """For each window, the least hash of the half-length windows inside it."""
    short = run_hashes(words, max(1, window // 2))
    reach = window - max(1, window // 2) + 1
    if len(words) < window:
        return np.zeros(0, np.uint64)
    out = short[: len(words) - window + 1].copy()
    for i in range(1, reach):
        np.minimum(out, short[i : i + len(out)], out=out)
    return out


def covered(starts: np.ndarray, window: int, n_words: int) -> np.ndarray:
    """Which words lie in a window that begins at one of ``starts``."""
    change = np.zeros(n_words + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + window, n_words), -1)
    return change.cumsum()[:-1] > 0


def without(text: str, starts: np.ndarray, window: int) -> tuple[int, int, str]:
    """Number of words, number removed, and the others joined by single spaces."""
    data = text.encode()
    first, after = spans(data)
    gone = covered(starts, window, len(first))
    kept = b" ".join([data[a:b] for a, b, g in zip(first.tolist(), after.tolist(), gone.tolist(), strict=True) if not g])
    return len(first), int(gone.sum()), kept.decode()


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """Windows that also start in a document with a smaller ``doc_id``.

    Returns the texts that share some short window (``doc_id``, ``text``, ``short``), and for those
    with repeats ``doc_id`` and ``starts``, the first words of the repeated windows.
    """

    @F.pandas_udf("array<long>")
    def short_windows(batch: pd.Series) -> pd.Series:
        return pd.Series([np.unique(seeds(word_hashes(t.encode()), window)).view(np.int64) for t in batch], dtype=object)

    rows = texts(docs).where("doc_id IS NOT NULL")
    short = rows.select("doc_id", F.explode(short_windows("text")).alias("short"))
    shared = short.groupBy("short").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    hits = short.join(shared.select("short"), "short").groupBy("doc_id").agg(F.collect_set("short").alias("short"))
    candidates = stored(rows.join(stored(hits, "shared-windows"), "doc_id"), "shared-passages")

    def long_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            starts, runs = [], []
            for text, own in zip(batch["text"], batch["short"], strict=True):
                words = word_hashes(text.encode())
                at = np.flatnonzero(np.isin(seeds(words, window), np.asarray(own).view(np.uint64)))
                starts.append(at)
                runs.append(run_hashes(words, window)[at])
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(s) for s in starts])
            if len(ids):
                yield pd.DataFrame({"doc_id": ids, "start": np.concatenate(starts), "run": np.concatenate(runs).view(np.int64)})

    runs = candidates.mapInPandas(long_windows, "doc_id long, start int, run long")
    first = runs.groupBy("run").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    again = runs.join(first, "run").where("doc_id > low")
    return candidates, stored(again.groupBy("doc_id").agg(F.collect_set("start").alias("starts")), "repeated-windows")


def remove_repeated_words(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document without the passages that an earlier document has.

    A word goes if it lies in a run of ``window`` words that also starts in a document
    with a smaller ``doc_id``. Columns: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_sha256``, the digest of the remaining words joined by single spaces. All
    windows are judged on the texts as given. A null text has no words. Rows repeated
    with one ``doc_id`` are not earlier than each other; a row without an id loses nothing.
    """

    @F.pandas_udf("n_words long, n_removed long, kept_sha256 string")
    def trim(text: pd.Series, starts: pd.Series) -> pd.DataFrame:
        out = []
        for t, s in zip(text, starts, strict=True):
            total, gone, kept = without(t, np.asarray(s if s is not None else [], np.int64), window)
            out.append((total, gone, hashlib.sha256(kept.encode()).hexdigest()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept_sha256"])

    candidates, again = repeated_windows(docs, window)
    trimmed = (
        candidates.select("doc_id", "text").join(again, "doc_id")
        .select("doc_id", F.xxhash64("text").alias("text_hash"), trim("text", "starts").alias("trimmed"))
        .dropDuplicates(["doc_id", "text_hash"])
    )
    whole = texts(docs).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), trim("text", F.lit(None).cast("array<int>")).alias("whole")
    )
    return whole.join(trimmed, ["doc_id", "text_hash"], "left").select(
        "doc_id", F.coalesce("trimmed", "whole").alias("r")
    ).select("doc_id", "r.*")


def repeated_words_report(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the 13-word passages of earlier ones."""
    return remove_repeated_words(read_documents(spark, folder))
