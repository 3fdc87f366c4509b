"""Different words are told apart, also long ones that are made to look alike to simple hashes."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from changeflow.llm import near_duplicates
from changeflow.llm.pieces import PieceEncoder
from changeflow.llm.token_files import encode_texts, word_encoder
from changeflow.llm.words import range_hashes, split_words

# The Thue-Morse sequence and its complement: polynomial hashes modulo a power of two are equal for them.
BITS = [bin(i).count("1") % 2 for i in range(1024)]
ONE, OTHER = ("".join("ab"[b ^ flip] for b in BITS) for flip in (0, 1))


def test_equal_ranges_only_have_equal_hashes():
    rng = np.random.default_rng(1)
    words = [bytes(rng.integers(97, 99, n).astype(np.uint8)) for n in rng.integers(0, 20, 5000)] + [ONE.encode(), OTHER.encode()]
    for shift in (0, 3):
        data = np.frombuffer(bytes(shift) + b" ".join(words), np.uint8)
        ends = np.cumsum([len(w) + 1 for w in words]) + shift - 1
        starts = ends - [len(w) for w in words]
        hashes = range_hashes(data, starts, ends).tolist()
        assert len(set(zip(hashes, words, strict=True))) == len(set(hashes)) == len(set(words))


def test_long_words_that_differ_in_every_letter(spark):
    texts = pa.array([ONE, OTHER])
    assert len(set(split_words(texts).hashes.tolist())) == 2
    docs = spark.createDataFrame([(1, f"{ONE} {ONE}x {ONE}y"), (2, f"{OTHER} {OTHER}x {OTHER}y")], "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, width=3, percent=85)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {1: 1, 2: 2}
    folder = os.environ["TOKENIZER_DIR"]
    pieces = PieceEncoder(os.path.join(folder, "piece_bpe_32k.model"))
    ids, at = pieces.encode(texts)
    assert pieces.decode(ids, at).to_pylist() == [ONE, OTHER]
    ids, at = encode_texts(texts, word_encoder(os.path.join(folder, "word_bpe_49k.json")))
    assert ids[: at[1]].tolist() != ids[at[1] :].tolist()
