"""Confirmed links equal all pairs, and chance does not condemn small hosts."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from changeflow.llm import host_quality, near_duplicates, warc


def groups(links, n):
    """The smallest member reachable from each of ``n`` items."""
    root = list(range(n))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return [top(i) for i in range(n)]


@pytest.mark.parametrize("percent", [80, 85])
def test_confirmed_links_connect_what_all_pairs_connect(percent):
    rng = np.random.default_rng(percent)
    sets = []
    for _ in range(150):
        base = sets[rng.integers(len(sets))] if sets and rng.random() < 0.7 else rng.integers(0, 2**63, rng.integers(1, 60), np.uint64)
        changed = base[rng.random(len(base)) > 0.06]
        sets.append(np.unique(np.concatenate([changed, rng.integers(0, 2**63, rng.integers(0, 4), np.uint64)])))
    sets = [s for s in sets if len(s)]
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j])) >= percent * len(np.union1d(sets[i], sets[j]))]
    found = near_duplicates.confirmed_links(sets, percent)
    assert set(map(frozenset, found)) <= set(map(frozenset, pairs))
    assert groups(found, len(sets)) == groups(pairs, len(sets))
    assert len(found) == len(sets) - len(set(groups(pairs, len(sets))))
    assert near_duplicates.confirmed_links(sets[:1], percent) == near_duplicates.confirmed_links([], percent) == []


def test_similar_but_unlinked_texts_are_told_apart_quickly():
    # Pages of one template: any two share 72 % of their shingles.
    rng = np.random.default_rng(3)
    template = rng.integers(0, 2**63, 84, np.uint64)
    sets = [np.sort(np.concatenate([template, rng.integers(0, 2**63, 16, np.uint64)])) for _ in range(3000)]
    began = time.process_time()
    assert near_duplicates.confirmed_links(sets, 80) == []
    assert time.process_time() - began < 15


def test_one_bad_document_does_not_condemn_its_host_where_few_fail(spark):
    rng = random.Random(4)
    good = " ".join(rng.choice("abcdefgh") + str(rng.randrange(9999)) for _ in range(80))
    symbols = good + " " + "#" * 200
    # Small hosts of one document and a few large ones, with one document in twenty that fails everywhere.
    rows = [(i, symbols if i % 20 == 0 else good, f"small{i}") for i in range(200)]
    rows += [(1000 + i, symbols if i % 20 == 0 else good, f"large{i % 4}") for i in range(200)]
    # One host that fails as a whole, and whose documents go.
    rows += [(2000 + i, symbols, "bad") for i in range(40)]
    judged = host_quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    kept = {r.doc_id for r in judged.where("kept").collect()}
    assert {i for i in range(2000) if i < 200 or 1000 <= i < 1200} == kept


def test_the_prior_takes_chance_for_chance():
    # Hosts of one document say nothing about how hosts differ.
    assert host_quality.prior_weight(100, 100, 100.0, 0.1, 10.0) == host_quality.PRIOR_DOCUMENTS
    assert host_quality.prior_weight(0, 0, 0.0, 0.0, 0.0) == host_quality.PRIOR_DOCUMENTS
    # Ten hosts of 100 documents, of which five fail all and five none: nothing is known of the next host.
    assert host_quality.prior_weight(10, 1000, 1e5, 0.5, 500.0) == host_quality.LEAST_PRIOR_DOCUMENTS
    # The same number of failures, spread evenly.
    assert host_quality.prior_weight(10, 1000, 1e5, 0.5, 250.0) == host_quality.PRIOR_DOCUMENTS


def test_every_archive_record_has_the_mandatory_fields():
    made = [warc.page_records(1, "http://a/", b"x" * 5000, "d", None, "2026-03-02T00:00:00Z", 1000), warc.page_records(2, None, b"", "d", 1, "2026-03-02T00:00:00Z")]
    for record in (r for records in made for r in records):
        for field in (b"WARC-Record-ID: ", b"Content-Length: ", b"WARC-Date: 2026-03-02T00:00:00Z", b"WARC-Type: "):
            assert b"\r\n" + field in record.partition(b"\r\n\r\n")[0]
