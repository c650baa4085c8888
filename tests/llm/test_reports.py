"""Reports with their usual settings: against the libraries and plain loops, and on held-out documents."""

import hashlib
import os
import re
import zlib
from math import log

import numpy as np
import pytest
import xxhash

from branchwise.llm import language_id, sentence_pieces, sharding, token_counts, toxicity

TEXTS = [None, "", " ", "One line.\nAnother line.", "  a  b ", "漢字 and 😀", "x<|endoftext|>y", "word " * 1500, "One line.\nAnother line."]


@pytest.fixture()
def folder(spark, scratch):
    """A table with odd texts, made up for the tests, and columns named like those of the reports."""
    rows = [(i, text, "n", 1.5) for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, score double").write.parquet(f"{scratch}/documents.parquet")
    return scratch


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_piece_digests_are_the_librarys(spark, folder):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in sentence_pieces.piece_report(spark, folder).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert got.pop(i) == (len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(library.decode(ids).encode())), text
    assert not got


def test_token_counts_are_the_librarys(spark, folder):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.token_report(spark, folder).collect()}
    for i, text in enumerate(TEXTS):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert got.pop(i) == (len((text or "").encode()), n, n > 1024), text
    assert not got


def lowest_draw(names: dict[str, float], doc_id: int) -> str:
    """The child with the lowest exponential draw, from the hash of its name and the id."""
    def draw(name: str) -> float:
        seed = xxhash.xxh64_intdigest(name.encode(), 42)
        unit = ((xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little"), seed) >> 12) + 0.5) / 2**52
        return -log(unit) / names[name]

    return min(names, key=draw)


def test_shards_are_drawn_level_by_level(spark):
    layout = [sharding.Shard("north", "n1", 0), sharding.Shard("north", "n1", 1, 3.0), sharding.Shard("north", "n2", 2),
              sharding.Shard("south", "s1", 3, 0.5), sharding.Shard("south", "s2", 4, 2.5)]
    docs = spark.createDataFrame([(i, TEXTS[i % len(TEXTS)]) for i in range(600)], "doc_id long, text string")
    rows = sharding.assign_shards(docs, layout).collect()
    assert len(rows) == 600
    for r in rows:
        region = lowest_draw({"/north": 5.0, "/south": 3.0}, r.doc_id)
        racks = {"/north": {"/north/n1": 4.0, "/north/n2": 1.0}, "/south": {"/south/s1": 0.5, "/south/s2": 2.5}}[region]
        rack = lowest_draw(racks, r.doc_id)
        assert r.shard == int(lowest_draw({str(s.number): s.weight for s in layout if f"/{s.region}/{s.rack}" == rack}, r.doc_id))
        data = (TEXTS[r.doc_id % len(TEXTS)] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "key", None)


def plain_profile(text: str) -> np.ndarray:
    """The profile of an ASCII text, one trigram at a time."""
    vectors = language_id._letter_vectors().astype(int)
    letters = [0 if c == " " else ord(c) for c in re.sub("[^a-z]+", " ", f" {text} ".lower())]
    total = np.zeros(vectors.shape[1])
    for a, b, c in zip(letters, letters[1:], letters[2:], strict=False):
        total += np.roll(vectors[a], 2) * np.roll(vectors[b], 1) * vectors[c]
    return total / np.linalg.norm(total)


def test_languages_equal_profiles_summed_trigram_by_trigram(spark):
    rows = [(i, f"{'Tolo mira-sela' if i % 2 else 'krug, WESCH tronk'} {'abc'[i % 3] * (i % 5)} x{i}", "ab"[i % 2]) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    prototypes = {}
    for i, text, lang in rows:
        if zlib.crc32(str(i).encode()) % 5:
            prototypes[lang] = prototypes.get(lang, 0) + plain_profile(text)
    found = {r.doc_id: r for r in language_id.identify(docs, language_id.learn_prototypes(docs)).collect()}
    for i, text, _ in rows:
        cosines = {lang: plain_profile(text) @ p / np.linalg.norm(p) for lang, p in prototypes.items()}
        assert found[i].lang_pred == max(cosines, key=cosines.get)
        assert found[i].score == pytest.approx(max(cosines.values()), abs=1e-5)


def test_language_of_held_out_documents(spark, data_root):
    known = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang", "text").toPandas()
    known = known[known["lang"].notna() & known["text"].fillna("").str.contains(r"[^\W\d_]")]
    found = language_id.language_report(spark, f"{data_root}/sf0.01").toPandas().merge(known, on="doc_id")
    unseen = found[found["held_out"]]
    assert len(unseen) > 50 and (unseen["lang_pred"] == unseen["lang"]).mean() > 0.95


def test_toxicity_of_held_out_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", "toxic").dropna().toPandas()
    found = toxicity.toxicity_report(spark, f"{data_root}/sf0.1").toPandas()
    assert ((found["score"] >= 0.5) == (found["predicted"] == 1)).all() and found["score"].between(0, 1).all()
    unseen = found[found["held_out"]].merge(labels, on="doc_id")
    ranks, toxic = unseen["score"].rank(), unseen["toxic"] == 1
    pairs = toxic.sum() * (~toxic).sum()
    # The share of (toxic, other) pairs that the scores put in the right order.
    assert pairs and (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / pairs > 0.9
