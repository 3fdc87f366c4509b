"""Archives round trip, exact search against brute force, and the whole pipeline, over small made-up tables."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from changeflow.llm import top_k, warc


def test_pages_survive_the_archives(spark, scratch):
    rng = random.Random(2)
    big = "<p>" + "".join(rng.choice("abcdé\r\n ") for _ in range(200_000))
    shared = "<html>" + "x\r\n\r\nWARC/1.1\r\n" * 20
    html = [None, "", "tiny", "tiny", shared, shared, shared, big, "é" * 60]
    rows = [(10 + i, f"http://h{i}.example/", h) for i, h in enumerate(html)] + [(14, "http://again.example/", shared)]
    path = os.path.join(scratch, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1)), path, segment_bytes=4096)
    got = sorted(warc.read_archives(spark, path).collect(), key=lambda r: (r.page_id, r.url))
    for (page_id, url, h), r in zip(sorted(rows, key=lambda r: r[:2]), got, strict=True):
        payload = (h or "").encode()
        revisit = h == shared and page_id != 14
        assert (r.page_id, r.url, r.record_type, r.refers_to) == (page_id, url, "revisit" if revisit else "response", 14 if revisit else None)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert r.payload == (None if revisit else payload)


def test_chunked_framing():
    payload = bytes(range(256)) * 100
    assert warc.unchunked(warc.chunked(payload, 777)) == payload and warc.unchunked(warc.chunked(b"")) == b""
    with pytest.raises(ValueError):
        warc.unchunked(warc.chunked(payload)[:-20])


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 60, (700, 24)).astype(int)
    vectors[100:160] = vectors[0]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None]), (None, [1] * 24), (902, [5])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    padded = np.vstack([vectors, np.eye(1, 24, dtype=int) * 5])
    ids = np.array([*range(700), 902])
    want = set()
    for q in range(0, 700, 7):
        scores = padded @ padded[q]
        best = [j for j in np.lexsort((ids, -scores)) if j != q][:5]
        want |= {(q, k + 1, int(ids[j]), int(scores[j])) for k, j in enumerate(best)}
    got = top_k.top_k(table, F.expr("vec_id % 7 = 0 and vec_id < 700"), 5).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert top_k.top_k(table.where("vec_id in (0, 7)"), F.lit(True), 5).count() == 2
    assert top_k.top_k(table.where("false"), F.lit(True), 5).count() == 0


def test_one_document_of_each_group_stays(spark, scratch):
    import corpus_pipeline

    def text(start: int) -> str:
        return " ".join(f"w{k}" for k in range(start, start + 60))

    # Copies with and without an id, an id that two different texts share, different texts without one, and blank texts.
    rows = [(3, text(0)), (2, text(0)), (2, text(0)), (None, text(0)), (4, text(100)), (4, text(200)), (None, text(300)), (None, text(400)), (None, text(400)), (5, None), (5, None), (6, " ")]
    docs = spark.createDataFrame([(i, t, "en", None, None) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    want = [(2, text(0)), (4, text(100)), (4, text(200)), (None, text(300)), (None, text(400)), (5, None), (5, None), (6, " ")]
    assert got.columns == docs.columns and sorted(((r.doc_id, r.text) for r in got.collect()), key=repr) == sorted(want, key=repr)
