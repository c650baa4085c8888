"""SentencePiece BPE encoding as merge rounds over flat arrays, and decoding.

The distinct words of a batch lie one after another in a single array of
symbols. In each round every word finds its best-ranked neighbouring pair and
merges it; finished words leave the array, until none remains. The result equals
the library's own encoding, which merges one pair at a time in the same order.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm.corpus import read_documents, texts

SPACE = "▁"  # stands for a space inside pieces
NO_PAIR = np.iinfo(np.int32).max
#: Distinct words whose ids a worker remembers (about 50 MB); beyond it starts afresh.
REMEMBERED_WORDS = 200_000
#: Characters of text that are encoded together.
CHARS_AT_ONCE = 1_000_000


class PieceEncoder:
    def __init__(self, path: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        lib, size = self.library, self.library.get_piece_size()
        # Only ordinary pieces are made by merges.
        ids = [i for i in range(size) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
        self.id_of = {lib.id_to_piece(i): i for i in ids}
        if any(SPACE in p.lstrip(SPACE) for p in self.id_of):
            raise ValueError(f"{path}: some piece spans two words")
        self.bytes_of = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_fallback = lib.is_byte(self.bytes_of[0])
        self.symbol = dict(self.id_of)
        for piece in self.id_of:
            for char in piece:
                self.symbol.setdefault(char, size + len(self.symbol))
        # The symbol of each code point; those in no piece have negative ones.
        self.symbol_of = -1 - np.arange(sys.maxunicode + 1, dtype=np.int32)
        single = {ord(c): i for c, i in self.symbol.items() if len(c) == 1}
        self.symbol_of[list(single)] = list(single.values())
        self.char_of = {i: chr(code) for code, i in single.items()}

        scores = np.array([lib.get_score(i) for i in ids])
        order = {s: r for r, s in enumerate(sorted(set(scores.tolist()), reverse=True))}
        rank = {i: order[s] for i, s in zip(ids, scores.tolist(), strict=True)}
        self.width = max(self.symbol.values()) + 1
        pairs, careful = {}, np.zeros(len(order), bool)
        for piece, i in self.id_of.items():
            for cut in range(1, len(piece)):
                left, right = self.symbol.get(piece[:cut]), self.symbol.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self.width + right] = i
                    # Making such a part can open a merge that goes first, so its copies are made one by one.
                    for part in (left, right):
                        if part in rank and rank[part] >= rank[i]:
                            careful[rank[part]] = True
        self.keys = np.array(sorted(pairs), np.int64)
        self.made = np.array([pairs[k] for k in self.keys.tolist()], np.int32)
        self.made_rank = np.array([rank[i] for i in self.made.tolist()], np.int32)
        self.careful = careful
        # A line end is in no piece, so words also end there.
        alone = "" if any("\n" in p for p in self.id_of) else "\n"
        self.words = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|{alone}+" if alone else ""))
        self.known: dict[str, bytes] = {}

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece that each pair of neighbours would make."""
        key = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = self.keys[at] == key
        return np.where(found, self.made_rank[at], NO_PAIR), self.made[at]

    def merge_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit integers."""
        symbols = self.symbol_of[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        word = np.repeat(np.arange(len(words), dtype=np.int32), np.fromiter(map(len, words), np.int64, len(words)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = np.full(len(symbols), NO_PAIR, np.int32)
        made = np.zeros(len(symbols), np.int32)

        def look(at: np.ndarray) -> None:
            """Renew what the symbols at ``at`` make with their right neighbours."""
            rank[at] = NO_PAIR
            at = at[at < len(symbols) - 1]
            at = at[(word[at] == word[at + 1]) & (symbols[at] >= 0) & (symbols[at + 1] >= 0)]
            rank[at], made[at] = self._pairs(symbols[at], symbols[at + 1])

        look(np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(starts, append=len(symbols))
            best = np.minimum.reduceat(rank, starts)
            if (over := best == NO_PAIR).any():
                out = np.repeat(over, lengths)
                done.append((word[out], symbols[out]))
                symbols, word, rank, made = symbols[~out], word[~out], rank[~out], made[~out]
                continue
            best_here = np.repeat(best, lengths)
            hits = np.flatnonzero(rank == best_here)
            # Of overlapping pairs every second one merges, from the left.
            run = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
            odd = (np.arange(len(hits)) - np.repeat(run, np.diff(run, append=len(hits)))) % 2
            first = np.diff(word[hits], prepend=-1) != 0
            hits = hits[first | ((odd == 0) & ~self.careful[best_here[hits]])]
            symbols[hits] = made[hits]
            stays = np.ones(len(symbols), bool)
            stays[hits + 1] = False
            now_at = np.cumsum(stays) - 1
            symbols, word, rank, made = symbols[stays], word[stays], rank[stays], made[stays]
            changed = now_at[hits]
            look(np.concatenate([changed, changed[changed > 0] - 1]))

        if not done:
            return []
        word, symbols = np.concatenate([w for w, _ in done]), np.concatenate([s for _, s in done])
        order = np.argsort(word, kind="stable")
        word, symbols = word[order], symbols[order]
        if (odd := (symbols < 0) | (symbols >= self.library.get_piece_size())).any():
            spelled = {s: self._spell(self.char_of[s] if s >= 0 else chr(-1 - s)) for s in set(symbols[odd].tolist())}
            parts = [spelled[s] if o else [s] for s, o in zip(symbols.tolist(), odd.tolist(), strict=True)]
            word = np.repeat(word, [len(p) for p in parts])
            symbols = np.array([i for p in parts for i in p], np.int32)
        ids = symbols.astype("<u4").tobytes()
        ends = np.searchsorted(word, np.arange(len(words) + 1)) * 4
        return [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]

    def _spell(self, char: str) -> list[int]:
        if char in self.id_of:
            return [self.id_of[char]]
        return [self.bytes_of[b] for b in char.encode()] if self.byte_fallback else [self.library.unk_id()]

    def encode(self, batch: list[str], ends: bool = True) -> list[bytes]:
        """Ids of each text; ``ends`` puts the begin and end ids around them."""
        begin, end = (np.array([i], "<u4").tobytes() if ends else b"" for i in (self.library.bos_id(), self.library.eos_id()))
        split = [self.words.findall(self.library.normalize(t)) for t in batch]
        if len(self.known) >= REMEMBERED_WORDS:
            self.known.clear()
        new = list(set().union(*split).difference(self.known))
        self.known.update(zip(new, self.merge_words(new), strict=True))
        return [begin + b"".join(map(self.known.__getitem__, words)) + end for words in split]

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per model and Python worker."""
    return PieceEncoder(path)


def _portions(batch: pd.Series) -> Iterator[list[str]]:
    """The texts of a batch in lists of a bounded number of characters."""
    part, size = [], 0
    for text in batch:
        part.append(text)
        size += len(text)
        if size >= CHARS_AT_ONCE:
            yield part
            part, size = [], 0
    if part:
        yield part


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``ids``: the text's ids with begin and end ids (``array<int>``).

    A null text counts as empty and has the two end ids alone. ``model`` is the
    path of a SentencePiece BPE model that every executor can open.
    """

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = piece_encoder(model)
        for batch in batches:
            for part in _portions(batch):  # each portion leaves the worker before the next is encoded
                yield pd.Series([np.frombuffer(ids, "<i4") for ids in encoder.encode(part)], dtype=object)

    return texts(docs).select("doc_id", encode("text").alias("ids"))


def encode_and_decode(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids`` as in ``encode_documents``, and ``decoded_sha256`` of the text decoded from them."""

    @F.pandas_udf("ids array<int>, decoded_sha256 string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(model)
        for batch in batches:
            for part in _portions(batch):
                encoded = encoder.encode(part)
                digests = [hashlib.sha256(encoder.decode(ids).encode()).hexdigest() for ids in encoded]
                yield pd.DataFrame({"ids": [np.frombuffer(ids, "<i4") for ids in encoded], "decoded_sha256": digests})

    return texts(docs).select("doc_id", both("text").alias("r")).select("doc_id", "r.ids", "r.decoded_sha256")


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and the ``text`` that its ``ids`` stand for; null ids give an empty text."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = piece_encoder(model)
        for batch in batches:
            yield pd.Series([encoder.library.decode([int(i) for i in ids]) if ids is not None else "" for ids in batch], dtype=object)

    return encoded.select("doc_id", decode("ids").alias("text"))


def piece_digests(docs: DataFrame, model: str) -> DataFrame:
    """Per document the number of ids, the digest of the ids and that of the decoded text."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(model)
        for batch in batches:
            for part in _portions(batch):
                rows = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
                        for ids in encoder.encode(part)]
                yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return texts(docs).select("doc_id", digests("text").alias("r")).select("doc_id", "r.*")


def piece_report(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Round trip of all documents; models lie in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return piece_digests(read_documents(spark, folder), os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
