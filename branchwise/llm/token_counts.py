"""Exact token counts of every prefix of a text, under a byte-level BPE vocabulary.

A sequence of BPE tokens is the encoding of its text exactly when every two
neighbours are: no merge across their border would have come before the merges
that built them. So the encoding of a prefix is the encoding of a shorter prefix
plus one last token, and one pass from left to right finds the count at every
position. The pass runs once per distinct word; a text's counts are the running
sum over its words. Truncation and budget questions are then look-ups.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm.corpus import read_documents, texts

#: How the vocabulary's pre-tokenizer cuts a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACES = regex.compile(r"\s{2,}")
CONTRACTION = regex.compile(r"'(?:re|ve|ll)")
#: Distinct words whose counts a worker remembers (about 150 MB); beyond it starts afresh.
REMEMBERED_WORDS = 700_000


def _byte_symbols() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others as U+0100 onwards."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PrefixCounts(dict):
    """Word -> change of the token count with each character, as signed bytes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        symbols = _byte_symbols()
        as_bytes = lambda token: bytes(symbols[c] for c in token)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = [(as_bytes(a), as_bytes(b)) for a, b in merges]
        token = {bytes([b]): b for b in range(256)} | {a + b: 256 + i for i, (a, b) in enumerate(pairs)}
        if len(token) != 256 + len(pairs):
            raise ValueError(f"{path}: some token is the result of two merges")
        self.parts = [None] * 256 + [(token[a], token[b]) for a, b in pairs]
        self.merged = {p: 256 + i for i, p in enumerate(self.parts[256:])}
        # Every end of a token, with the token that it is or -1: a search to the left stops where no token ends so.
        self.tails = {t[i:]: -1 for t in token for i in range(1, len(t))} | token
        self.fits: dict[tuple[int, int], bool] = {}
        special = [regex.escape(t["content"]) for t in spec.get("added_tokens", [])]
        self.special = regex.compile("|".join(special)) if special else None

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one edge while ``token`` is built, with the merge that ends each."""
        edge, until = [], math.inf
        while True:
            edge.append((token, until))
            if self.parts[token] is None:
                return edge
            token, until = self.parts[token][side], token

    def _neighbours(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` can stand side by side in an encoding."""
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                merge = self.merged.get((a, b))
                # Equal merges run from left to right: one across the border precedes one in ``right``.
                if merge is not None and merge < a_until and merge <= b_until:
                    return False
        return True

    def _bytewise(self, word: bytes) -> list[int]:
        """Token counts of ``word[:0]``, ``word[:1]``, ... ``word``."""
        last, count = [-1] * (len(word) + 1), [0] * (len(word) + 1)
        tails, fits = self.tails, self.fits
        for end in range(1, len(word) + 1):
            # Of the tokens that end here exactly one fits the encoding before it.
            for start in range(end - 1, -1, -1):
                t = tails.get(word[start:end])
                if t is None:
                    break
                if t < 0:
                    continue
                if start:
                    pair = (last[start], t)
                    ok = fits.get(pair)
                    if ok is None:
                        if len(fits) >= 2 * REMEMBERED_WORDS:
                            fits.clear()
                        ok = fits[pair] = self._neighbours(*pair)
                    if not ok:
                        continue
                last[end], count[end] = t, count[start] + 1
                break
        return count

    def __missing__(self, word: str) -> bytes:
        count = self._bytewise(word.encode())
        if len(count) != len(word) + 1:
            count = [count[e] for e in accumulate((len(c.encode()) for c in word), initial=0)]
        if CONTRACTION.fullmatch(word):  # a cut contraction is split differently: ' and r
            count[2] = 2
        change = bytes([(b - a) & 255 for a, b in pairwise(count)])
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = change
        return change

    def _plain(self, text: str) -> np.ndarray:
        changes = b"".join(map(self.__getitem__, WORDS.findall(text)))
        counts = np.frombuffer(changes, np.int8).cumsum(dtype=np.int32)
        # White space before a word is cut before its last character, but a prefix that ends in it is not.
        for run in SPACES.finditer(text):
            before = counts[run.start() - 1] if run.start() else 0
            counts[run.start() : run.end()] = before + np.frombuffer(self[run[0]], np.int8).cumsum(dtype=np.int32)
        return counts

    def of(self, text: str) -> np.ndarray:
        """Token counts of ``text[:1]``, ``text[:2]``, ... ``text``."""
        if self.special is None or not self.special.search(text):
            return self._plain(text)
        out, base, at = [], 0, 0
        for mark in self.special.finditer(text):
            before = text[at : mark.start()]
            out.append(self._plain(before) + base)
            # Half a special token is ordinary text that can join the word before it.
            out.append(np.array([self._plain(before + mark[0][:i])[-1] for i in range(1, len(mark[0]))], np.int32) + base)
            base += (int(out[-2][-1]) - base if before else 0) + 1
            out.append(np.array([base], np.int32))
            at = mark.end()
        out.append(self._plain(text[at:]) + base)
        return np.concatenate(out)


@lru_cache(maxsize=2)
def prefix_counts(path: str) -> PrefixCounts:
    """One table per vocabulary and Python worker."""
    return PrefixCounts(path)


def token_prefixes(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``prefix_tokens``: the token count of each prefix, by its length in characters.

    Entry i (from 0) is the count of the first i + 1 characters. Null and
    empty texts have no entries. ``vocabulary`` is the path of a
    ``tokenizers`` file that every executor can open.
    """

    @F.pandas_udf("array<int>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = prefix_counts(vocabulary)
        for batch in batches:
            yield pd.Series([table.of(t) for t in batch], dtype=object)

    return texts(docs).select("doc_id", count("text").alias("prefix_tokens"))


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """Size of each text in bytes and tokens, and how much of it fits a token budget.

    Columns: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` (more than
    ``limit`` tokens) and ``fit_chars``, the length of the longest prefix of at
    most ``limit`` tokens. A null text counts as empty and has 0 tokens.
    Special strings inside a text count as the library counts them, as one token.
    """

    @F.pandas_udf("n_tokens long, fit_chars long")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = prefix_counts(vocabulary)
        for batch in batches:
            rows = []
            for text in batch:
                counts = table.of(text)
                total = int(counts[-1]) if len(counts) else 0
                fitting = len(counts) if total <= limit else int(np.flatnonzero(np.append(0, counts) <= limit)[-1])
                rows.append((total, fitting))
            yield pd.DataFrame(rows, columns=["n_tokens", "fit_chars"])

    return (
        texts(docs)
        .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), measure("text").alias("m"))
        .select("doc_id", "n_bytes", "m.n_tokens", (F.col("m.n_tokens") > limit).alias("over_limit"), "m.fit_chars")
    )


def token_report(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents; vocabularies lie in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_documents(spark, folder), os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
