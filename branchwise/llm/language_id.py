"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram's vector is the product
of its letters' vectors, each rotated by its place, and a text's profile is the
sum over its trigrams. A language's prototype bundles the profiles of texts known
to be in it; a text gets the language whose prototype has the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm.corpus import read_documents, stored, texts
from branchwise.llm.held_out import held_out
from branchwise.llm.letters import letters, ngrams

DIMENSIONS = 1024
UNDETERMINED = "und"
#: Texts whose profiles are made in one matrix product.
TEXTS_AT_ONCE = 256
#: Trigrams whose vectors are in memory at one time.
TRIGRAMS_AT_ONCE = 2048
#: Letters from which a low cosine tells that a text is in no known language; shorter texts vary too much.
LONG_TEXT = 200
#: Held-out texts of a language from which its lowest cosines are known.
LEAST_TEXTS = 20


def _letter_vectors() -> np.ndarray:
    return np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (256, DIMENSIONS))


@lru_cache(maxsize=1)
def _placed_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors of all letters as the first, second and third of a trigram."""
    single = _letter_vectors()
    return np.roll(single, 2, 1), np.roll(single, 1, 1), single


def profiles(batch: list[str]) -> np.ndarray:
    """One profile of length 1 per text; all zeros for a text without letters."""
    numbers = [letters(t) for t in batch]
    found = [np.unique(ngrams(n, 3), return_counts=True) if n.any() else (np.zeros(0, np.uint32), np.zeros(0, int)) for n in numbers]
    codes, place = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
    counts = np.zeros((len(batch), len(codes)), np.float32)
    counts[np.repeat(np.arange(len(batch)), [len(c) for c, _ in found]), place] = np.concatenate([n for _, n in found])
    first, second, third = _placed_vectors()
    out = np.zeros((len(batch), DIMENSIONS), np.float32)
    for i in range(0, len(codes), TRIGRAMS_AT_ONCE):
        some = codes[i : i + TRIGRAMS_AT_ONCE]
        bound = first[some >> 16] * second[some >> 8 & 255] * third[some & 255]
        out += counts[:, i : i + TRIGRAMS_AT_ONCE] @ bound.astype(np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _portions(texts: pd.Series) -> Iterator[list[str]]:
    for i in range(0, len(texts), TEXTS_AT_ONCE):
        yield texts.iloc[i : i + TEXTS_AT_ONCE].tolist()


def learn_prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """A prototype for each non-null ``lang`` of ``docs``, from ``text`` and ``lang`` alone.

    Every document counts, but for the held-out ones, which are never used.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out()).select("lang", "text")

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                for part in _portions(group["text"]):
                    sums[lang] = sums.get(lang, 0) + profiles(part).sum(0, dtype=np.float64)
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "dimension": np.arange(DIMENSIONS), "value": total})

    parts = stored(known.mapInPandas(bundle, "lang string, dimension int, value double"), "language-profiles")
    out: dict[str, np.ndarray] = {}
    # One row per language and dimension reaches the driver.
    for r in parts.groupBy("lang", "dimension").agg(F.sum("value").alias("value")).collect():
        out.setdefault(r["lang"], np.zeros(DIMENSIONS))[r["dimension"]] = r["value"]
    return {lang: v / max(np.linalg.norm(v), 1e-9) for lang, v in sorted(out.items())}


def _language_of(text: str, prototypes: dict[str, np.ndarray]) -> Column:
    """``lang_pred`` and ``score`` of a text column without nulls, as ``identify`` gives them."""
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names], np.float32).reshape(len(names), DIMENSIONS).T

    @F.pandas_udf("lang_pred string, score double")
    def compare(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for part in _portions(batch):
                own = profiles(part)
                known = own.any(1) & bool(names)
                cosines = own @ matrix if names else np.zeros((len(part), 1))
                best = cosines.argmax(1)
                score = np.where(known, np.clip(cosines.max(1), 0, 1), 0.0).astype(float)
                out.append(pd.DataFrame({
                    "lang_pred": [names[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)], "score": score,
                }))
            yield pd.concat(out) if out else pd.DataFrame({"lang_pred": [], "score": []})

    return compare(text)


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the cosine, 0 at least) for each document.

    ``lang_pred`` is ``und`` with score 0 if the text is null or has no letter, or
    if there is no prototype. Equal cosines go to the language first by name.
    """
    return texts(docs).select("doc_id", _language_of("text", prototypes).alias("r")).select("doc_id", "r.lang_pred", "r.score")


def _is_long() -> Column:
    return (F.length("text") >= LONG_TEXT) & (F.regexp_count("text", F.lit(r"\p{L}")) >= LONG_TEXT)


def least_scores(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> dict[str, float]:
    """For each language the cosine below which a long text is not in it.

    That is half of what 99 % of all its long held-out texts reach. Languages with
    fewer than ``LEAST_TEXTS`` of those have no bound.
    """
    rows = docs.where(F.col("lang").isin(list(prototypes)) & held_out() & _is_long())
    scored = stored(rows.select("lang", _language_of("text", prototypes)["score"].alias("score")), "language-scores")
    found = scored.groupBy("lang").agg(F.count("score").alias("n"), F.percentile_approx("score", 0.01).alias("low"))
    return {r["lang"]: r["low"] / 2 for r in found.where(F.col("n") >= LEAST_TEXTS).collect()}


def in_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the long texts that are in none of the languages which ``lang`` names."""
    prototypes = learn_prototypes(docs)
    least = least_scores(docs, prototypes) if prototypes else {}
    if not least:
        return docs
    found = _language_of(F.coalesce("text", F.lit("")), prototypes)
    bound = F.try_element_at(F.create_map(*[F.lit(x) for pair in least.items() for x in pair]), found["lang_pred"])
    return docs.where(~F.coalesce((found["score"] < bound) & _is_long(), F.lit(False)))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents, learned from the four fifths that are not held out."""
    docs = read_documents(spark, folder)
    found = identify(docs, learn_prototypes(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
