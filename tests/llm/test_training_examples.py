"""Hard negatives, byte pair ids and fill-in-the-middle examples against plain versions of their rules."""

from __future__ import annotations

import hashlib
import os
import random
import struct

import numpy as np
import pytest

from changeflow.llm import bpe, fill_in_middle, hard_negatives, queries
from pyspark.sql import functions as F

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

TEXTS = [
    None, "", "   ", "\n\t", "Hello WORLD, it's fine.", "a" * 3000, "aaaa abab ababab", "don't 1234 !!??",
    "İstanbul ΟΔΟΣ straße 日本語 😀😀 x", "été no break", "x<|endoftext|>y <|startoftext|>", "word. word, word.,", "w</w> </w>",
    "<P> marked", "a<M>b", "one two  three\nfour " * 400, "Hello WORLD, it's fine.",
]


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture
def documents(spark, scratch):
    # One id is missing and one is repeated.
    save(spark, scratch, "documents", [*enumerate(TEXTS), (None, "no id"), (4, "a second text")], "doc_id long, text string")
    return scratch


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_ids_and_decoded_text_are_those_of_the_library(spark, documents):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(MODEL)
    expected = []
    for doc_id, text in [*enumerate(TEXTS), (None, "no id"), (4, "a second text")]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), sha(struct.pack(f"<{len(ids)}I", *ids)), sha(decoded.encode())))
    assert sorted(map(tuple, queries.word_pair_ids(spark, documents).collect()), key=str) == sorted(expected, key=str)


def test_backtracking_equals_the_library_on_random_words():
    from tokenizers import Tokenizer

    import pyarrow as pa

    library, model, rng = Tokenizer.from_file(MODEL), bpe.BytePairs(MODEL), random.Random(5)
    texts = ["".join(rng.choice("abcdehinorst n's.,1Aé") for _ in range(rng.randint(0, 50))) for _ in range(2000)]
    ids, at = model.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert model.decode(ids, at).to_pylist() == [library.decode(ids[a:b].tolist(), skip_special_tokens=False) for a, b in zip(at[:-1], at[1:], strict=True)]


def test_forgetting_words_changes_no_id(monkeypatch):
    import pyarrow as pa

    model = bpe.BytePairs(MODEL)
    texts = pa.array(["some words", "more words again", "some words"])
    before = [x.tolist() for x in model.encode(texts)]
    monkeypatch.setattr(bpe, "KEPT_WORDS", 1)
    monkeypatch.setattr(bpe, "KEPT_PAIRS", 1)
    assert [x.tolist() for x in model.encode(texts)] == before == [x.tolist() for x in model.encode(texts)]


def infilled(doc_id, text):
    """One example, cut by plain slices."""
    text = text or ""
    digest = sha(f"1:{'' if doc_id is None else doc_id}".encode())
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    if not text or h3 % 100 >= 90 or any(m in text for m in ("<P>", "<S>", "<M>")):
        return doc_id, n, "plain", None, None, sha(text.encode()), sha(text.encode())
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    form = "spm" if h4 % 100 < 20 else "psm"
    parts = ["<P>" + text[:a], "<S>" + text[b:]]
    output = "".join(parts if form == "psm" else parts[::-1]) + "<M>" + text[a:b]
    return doc_id, n, form, a, b - a, sha(output.encode()), sha(text.encode())


def test_infilling_examples(spark, documents):
    expected = [infilled(i, t) for i, t in [*enumerate(TEXTS), (None, "no id"), (4, "a second text")]]
    found = [tuple(r) for r in queries.infilling_examples(spark, documents).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}


def test_cuts_between_words_keep_words_whole(spark):
    rows = [(i, "alpha beta  gamma\ndelta") for i in range(60)]
    made = fill_in_middle.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string"), unit=r"\S+", changed=100)
    found = made.withColumn("text", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert {r["text"] for r in found} == {rows[0][1]} and {r["n"] for r in found} == {4}
    assert {r["prefix_chars"] for r in found} <= {0, 6, 12, 18, 23}


def test_skip_list_finds_every_rank():
    rng = np.random.default_rng(3)
    for size in (0, 1, 31, 32, 33, 5000):
        widths = rng.integers(1, 9, size)
        units, ends = fill_in_middle.SkipList(widths), np.concatenate([[0], np.cumsum(widths)])
        assert [units.code_points(r) for r in range(size + 1)] == ends.tolist()


def negatives_of(rows):
    """All anchors' hard negatives by sorting all other rows."""
    out = []
    usable = {}
    for i, v, label in rows:
        if v is None or label is None or any(x is None or not np.isfinite(x) for x in v):
            continue
        usable[i] = ([int(np.floor(256 * float(x))) for x in v], (label + 1) % 10 if i % 7 == 0 else label)
    for i, (v, label) in usable.items():
        if i % 50:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), j, other) for j, (w, other) in usable.items() if j != i)
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            hard = [(s, j) for s, j, other in ranked if other != label and -50 * p <= -100 * s <= -95 * p][:3]
            out += [(i, positive, k, j, -p, -s) for k, (s, j) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [16384, 70])
def test_mined_negatives(spark, scratch, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", max(2, block // 20))
    rng = np.random.default_rng(4)
    # Coarse components give many ties and scores of 0; a third of all rows share a label.
    vectors = np.round(rng.normal(size=(400, 3)) * 2) / 2
    rows = [(i, v.tolist(), int(rng.choice([1, 1, 2, 3, 9]))) for i, v in enumerate(vectors)]
    rows[50] = (50, [0.0, 0.0, 0.0], 1)
    rows[100] = (100, None, 1)
    rows[101] = (101, [1.0, None, 0.5], 1)
    rows[102] = (102, [1.0, float("nan"), 0.5], 1)
    rows[103] = (103, [1.0, float("inf"), 0.5], 1)
    rows[150] = (150, [1.0, 1.0, 1.0], None)
    rows[200] = (200, [1.0, 1.0, 1.0], 77)  # the only row of its label
    save(spark, scratch, "embeddings", rows, "vec_id long, embedding array<float>, label int")
    expected = negatives_of(rows)
    assert expected and sorted(map(tuple, queries.mined_negatives(spark, scratch).collect())) == expected


def test_repeated_ids_count_once(spark):
    rows = [(0, [3, 1], 1), (1, [3, 0], 1), (1, [3, 0], 1), (2, [2, 0], 2), (2, [2, 0], 2), (0, [9, 9], 5)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, label long")
    assert [tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 9, 6)]


def test_empty_tables_give_empty_results(spark, scratch):
    save(spark, scratch, "documents", [], "doc_id long, text string")
    save(spark, scratch, "embeddings", [], "vec_id long, embedding array<float>, label int")
    for job in (queries.word_pair_ids, queries.infilling_examples, queries.mined_negatives):
        assert job(spark, scratch).collect() == []
