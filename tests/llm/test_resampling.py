"""Resampling against plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from lotcast.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text, longest_run):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]


def plain(rows, target, percent, longest_run, buckets, least_words, seed):
    bucket = lambda feature: zlib.crc32(feature.encode()) % buckets
    cut = [(doc, *plain_features(text, longest_run)) for doc, text in rows]
    s = Counter(bucket(f) for _, _, found in cut for f in found)
    t = Counter(bucket(f) for text in target for f in plain_features(text, longest_run)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    out, fit = {}, []
    for doc, words, found in cut:
        weight = sum(gain(bucket(f)) for f in found)
        h = int(hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc] = [len(found), weight, score, None]
        if len(words) >= least_words:
            fit.append((-score, doc))
    for rank, (_, doc) in enumerate(sorted(fit)[: len(fit) * percent // 100], 1):
        out[doc][3] = rank
    return out


def test_checksums_of_spans():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 3000, dtype=np.uint8)
    starts, sizes = rng.integers(0, 2000, 2000), rng.integers(1, 1000, 2000)
    want = [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(starts, sizes)]
    assert resampling.crc32_spans(data, starts, sizes).tolist() == want
    assert len(resampling.crc32_spans(data, starts[:0], sizes[:0])) == 0


@pytest.mark.parametrize("longest_run, buckets", [(1, 10_000), (3, 70_000)])
def test_equals_plain_python(spark, documents, odd_texts, longest_run, buckets):
    rng = np.random.default_rng(4)
    words = np.array(["parking", "Lot", "naïve", "42", "x" * 200, "the", "The", "-", "\x00", "漢字", "o'clock"])
    rows = odd_texts + [(i, " ".join(rng.choice(words, rng.integers(0, 40)))) for i in range(100, 400)]
    target = ["the parking lot is full", None, "", "x" * 200]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS weight", "'x' AS fit", "'x' AS place", "'x' AS s")
    wanted = spark.createDataFrame([(t, 1) for t in target], "text string, bucket int")
    found = resampling.resample(docs, wanted, 10, longest_run, buckets, least_words=5).collect()
    want = plain(rows, target, 10, longest_run, buckets, 5, 2024)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == want and len(found) == len(want)


def test_ties_and_odd_tables(spark, no_documents):
    """Copies of one row tie in everything, and a row without an id is never drawn."""
    docs = spark.createDataFrame([(5, "a b c")] * 4 + [(None, "a b c")], "doc_id long, text string")
    rows = resampling.resample(docs, docs, 50, least_words=1).collect()
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2]
    assert [(r.score, r["rank"]) for r in rows if r.doc_id is None] == [(None, None)]
    assert resampling.resample(no_documents, docs, 10).count() == 0
    assert resampling.resample(docs, no_documents, 10, least_words=1).count() == 5
