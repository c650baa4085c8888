"""Toxicity scores from a linear classifier over character n-grams.

A feature is the presence of an n-gram of letters, word ends included. It is
scaled by its naive Bayes log-count ratio: how much more often toxic texts have
it than others. Logistic regression then weighs the scaled features. N-grams that
are about as frequent on both sides say nothing and are left out, so a few toxic
words count the same in a short text and in a very long one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm.corpus import read_documents, stored, texts
from branchwise.llm.held_out import bounded_sample, held_out
from branchwise.llm.letters import letters, ngrams
from branchwise.sources.layers import read_table

GRAM = 5
#: N-grams are counted in 2**BITS cells.
BITS = 20
#: Least distance of a feature's log-count ratio from 0: in standard errors, and as such.
CLEAR, LEAST = 3.0, 1.0


def cells(text: str) -> np.ndarray:
    """The distinct n-gram cells of a text."""
    grams = ngrams(letters(text), GRAM) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique((grams >> np.uint64(64 - BITS)).astype(np.uint32))


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # per cell: ratio times learned weight
    bias: float

    def score(self, text: str) -> float:
        margin = self.bias + float(self.weights[cells(text)].sum())
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def log_count_ratios(toxic: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Per cell, from the number of toxic and other texts that have it; 0 where the ratio isn't clear."""
    a, b = toxic + 1.0, other + 1.0
    ratio = np.log(a / a.sum()) - np.log(b / b.sum())
    return np.where(np.abs(ratio) > np.maximum(LEAST, CLEAR * np.sqrt(1 / a + 1 / b)), ratio, 0.0)


def fit_logistic(
    rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, penalty: float = 1e-4, rate: float = 0.05, steps: int = 200
) -> ToxicityModel:
    """Logistic regression on the scaled features, by gradient descent with a step size for each weight."""
    used, at = np.unique(np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64), return_inverse=True)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    value = ratios[used][at]
    weights = np.zeros(len(used) + 1)  # the last one is the bias
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for k in range(1, steps + 1):
        margin = np.bincount(row, value * weights[:-1][at], minlength=len(rows)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        slope = np.bincount(at, value * error[row], minlength=len(used)) / len(rows) + penalty * weights[:-1]
        slope = np.append(slope, error.mean())
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        weights -= rate * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-8)
    out = np.zeros(len(ratios), np.float32)
    out[used] = weights[:-1] * ratios[used]
    return ToxicityModel(out, float(weights[-1]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 4000) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the texts of those documents.

    About ``per_label`` documents of each label are used at most; held-out documents
    and null labels never. With one label alone, every text gets a score on its side.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(F.col("toxic").isNotNull() & ~held_out())
    chosen = stored(bounded_sample(known, per_label, "toxic"), "toxicity-labels")
    rows = texts(docs).join(chosen, "doc_id").select("text", "toxic")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((2, 2**BITS), np.int64)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                found[int(toxic > 0), cells(text)] += 1
        seen = np.flatnonzero(found.any(0))
        yield pd.DataFrame({"cell": seen, "toxic": found[1, seen], "other": found[0, seen]})

    counts = rows.mapInPandas(count, "cell int, toxic long, other long")
    # At most 2**BITS rows reach the driver, whatever the number of texts.
    table = counts.groupBy("cell").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).toPandas()
    toxic, other = np.zeros(2**BITS), np.zeros(2**BITS)
    toxic[table["cell"]], other[table["cell"]] = table["toxic"], table["other"]
    ratios = log_count_ratios(toxic, other)
    clear = ratios != 0

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = (cells(t) for t in batch["text"])
            yield pd.DataFrame({"cells": [c[clear[c]].astype(np.int32) for c in own], "toxic": batch["toxic"]})

    sample = rows.mapInPandas(features, "cells array<int>, toxic int").toPandas()
    if sample.empty:
        return ToxicityModel(np.zeros(2**BITS, np.float32), -1.0)
    return fit_logistic([np.asarray(c, np.int64) for c in sample["cells"]], (sample["toxic"].to_numpy() > 0).astype(float), ratios)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 up); a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 4 bytes for each of 2**BITS cells

    @F.pandas_udf("double")
    def score(batch: pd.Series) -> pd.Series:
        return batch.map(shared.value.score).astype(float)

    scored = texts(docs).select("doc_id", score("text").alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones that are not held out."""
    docs = read_documents(spark, folder)
    scores = score_toxicity(docs, learn_toxicity(docs, read_table(spark, folder, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")
