import random
import re
import textwrap
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from lotcast.llm import decontamination, licenses, quality, simhash
from lotcast.llm.components import components

WORD = re.compile("[^\x20\x09-\x0d]+")


def prose(rng, n):
    """Made-up words."""
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n))


def test_statistics_equal_a_plain_count(documents, odd_texts, spark):
    rng = random.Random(2)
    made = [(100 + i, "\n".join(rng.choices([prose(random.Random(k), 9) for k in range(4)] + ["", "# a | b"], k=8))) for i in range(30)]
    more = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in made], "doc_id long, text string, lang string, source string, n_chars long")
    got = {r.doc_id: r for r in quality.quality_verdicts(documents.select(more.columns).union(more)).collect()}
    for doc, text in [*odd_texts, *made]:
        text = text or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert tuple(got[doc])[1:7] == want, doc
        assert not (failed and got[doc].kept)


def test_outliers_go_and_ordinary_texts_stay(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, rng.randint(20, 400)), "en", "a" if i % 3 else "b", 0) for i in range(400)]
    junk = [(1000 + i, re.sub(" ", "$$$ ", prose(rng, 80)), "en", "a", 0) for i in range(60)]
    docs = spark.createDataFrame(rows + junk, "doc_id long, text string, lang string, source string, n_chars long")
    kept = {r.doc_id for r in quality.quality_verdicts(docs).where("kept").collect()}
    assert kept == {r[0] for r in rows}


@pytest.mark.parametrize("size", [3, 49, 51])
def test_small_groups_are_judged_too(spark, size):
    """Languages of a few documents, next to a large one."""
    rng = random.Random(5)
    rows = [(i, prose(rng, rng.randint(60, 300)), "en", "a", 0) for i in range(300)]
    rows += [(1000 + i, prose(rng, rng.randint(60, 300)), "fr", f"b{i % 2}", 0) for i in range(size)]
    junk = [(2000, re.sub(" ", "$$$ ", prose(rng, 200)), "fr", "b0", 0), (2001, " ".join(w for w in prose(rng, 30).split() for _ in range(5)), "fr", "b1", 0)]
    docs = spark.createDataFrame(rows + junk, "doc_id long, text string, lang string, source string, n_chars long")
    assert {r.doc_id for r in quality.quality_verdicts(docs).where("kept").collect()} == {r[0] for r in rows}


def test_robust_estimates_equal_a_plain_computation(spark):
    rng = np.random.default_rng(3)
    size = len(quality.FEATURES)
    x = rng.normal(size=(400, size)) @ rng.normal(size=(size, size))
    x[:60] += 25  # outliers
    rows = [("g", 100, *map(float, v)) for v in x]
    points = spark.createDataFrame(rows, ["cell", "n_words", *quality.FEATURES])
    got = quality._whitened(quality.robust_estimates(points, "cell"))
    distance = [r[0] for r in points.join(got, "cell").select(*quality.FEATURES, quality._distance().alias("d")).orderBy(*quality.FEATURES).select("d").collect()]

    low = lambda v, share=0.5: np.sort(v, axis=0)[int(np.ceil(share * len(v))) - 1]
    floor = np.array(list(quality.LEAST_SPREAD.values())) ** 2
    centre = low(x)
    spread = np.diag((1.4826 * low(np.abs(x - centre))) ** 2 + floor)
    far = lambda: np.einsum("ni,ij,nj->n", x - centre, np.linalg.inv(spread), x - centre)
    for _ in range(quality.CONCENTRATION_STEPS):
        near = x[far() <= low(far(), quality.KEPT_SHARE)]
        centre, spread = near.mean(0), quality.CONSISTENCY * np.cov(near.T, bias=True) + np.diag(floor)
    want = far()[np.lexsort(x.T[::-1])] * 100 / (100 + quality.SHORT_WORDS)
    np.testing.assert_allclose(distance, want, rtol=1e-6)


def test_near_duplicates_equal_all_pairs(documents, odd_texts, spark):
    rng = random.Random(6)
    base = prose(rng, 300).split()
    made = []
    for i in range(150):  # near copies that differ in a few words
        words = list(base)
        for at in rng.sample(range(300), rng.randint(0, 12)):
            words[at] = "Changed"
        made.append((100 + i, " ".join(words)))
    more = spark.createDataFrame(made, "doc_id long, text string")
    got = {r.doc_id: r for r in simhash.near_duplicates(documents.select("doc_id", "text").union(more)).collect()}
    bits = {}
    for doc, text in [*odd_texts, *made]:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[doc].fingerprint == f"{bits[doc]:016x}"
    label = {d: d for d in bits}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(bits, 2):
            if (bits[a] ^ bits[b]).bit_count() <= 4 and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    assert {d: r.component_id for d, r in got.items()} == label


@pytest.mark.parametrize("bucket", [7, 4096])
def test_large_buckets_lose_no_link(spark, monkeypatch, bucket):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    rng = np.random.default_rng(8)
    centres = rng.integers(0, 1 << 62, 5, dtype=np.int64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(62, 3, replace=False)) for _ in range(200)])
    values = np.unique(np.concatenate([centres, centres[rng.integers(0, 5, 200)] ^ flips]))
    frame = spark.createDataFrame([(int(v),) for v in values], "bits long")
    roots = {r.node: r.root for r in components(simhash.near_links(frame, 4)).collect()}
    nearest = np.bitwise_count(values[:, None] ^ centres[None]).argmin(1)
    assert len({roots[int(v)] for v in values}) == 5
    assert len({(roots[int(v)], int(c)) for v, c in zip(values, nearest)}) == 5


def test_search_plan_meets_all_close_pairs():
    rng = np.random.default_rng(9)
    sample = rng.integers(0, 1 << 63, 500, dtype=np.uint64)
    for total in (10, 100_000, 10**9):
        plan = simhash.search_plan(sample, total, 4)
        for _ in range(300):
            a = int(rng.integers(0, 1 << 63))
            b = a ^ sum(1 << int(x) for x in rng.choice(64, 4, replace=False))
            assert any(a & mask == (b ^ flip) & mask for mask, flip in plan)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({found[i] for i in range(41)}) == 1 == len({found[100 + i] for i in range(30)})
    assert found[0] != found[100] and len(found) == 71


def test_passages_are_found_with_words_replaced(spark, documents):
    rng = random.Random(10)
    items = [(i, prose(rng, 30)) for i in range(5)] + [(9, None), (10, "too short")]
    rows, want = [], set()
    for i, (item, text) in enumerate(items[:5]):
        words = text.split()
        for at in range(4, 30, 7):  # one word in seven replaced
            words[at] = "other"
        rows += [(200 + i, f"{prose(rng, 50)}. {' '.join(words).upper()}! {prose(rng, 20)}"), (300 + i, " ".join(text.split()[:13])), (400 + i, prose(rng, 500))]
        want |= {(200 + i, item), (300 + i, item)}
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = decontamination.benchmark_overlaps(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    assert all(r.start == 50 for r in found if r.doc_id < 300)


def test_overlaps_equal_a_plain_comparison(spark):
    """Items of 1 to 16 words, whole, cut and with words replaced, against every alignment."""
    rng = random.Random(11)
    items = [(n, prose(rng, n)) for n in range(1, 17)] + [(50, None), (51, " . ")]
    docs = [(0, None), (1, "")]
    for n, text in items[:16]:
        w = text.split()
        changed = [*w[: n // 2], "Other", *w[n // 2 + 1 :]]
        docs += [(10 * n + k, " ".join([*prose(rng, 7).split(), *part, *prose(rng, 4).split()])) for k, part in enumerate([w, w[1:], changed])]
    want = set()
    for doc, text in docs:
        words = (text or "").lower().split()
        for item, other in items[:16]:
            wanted = other.lower().split()
            best = None
            for start in range(1 - len(wanted), len(words)):
                same = [0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(wanted)]
                equal = max(sum(same[i : i + 13]) for i in range(max(1, len(same) - 12)))
                if equal >= min(11, len(wanted)):
                    best = max(best or (0, 0, -999), (equal, sum(same), -start))
            if best:
                want.add((doc, item, best[0], best[1], -best[2]))
    schema = "id long, text string"
    found = decontamination.benchmark_overlaps(spark.createDataFrame(docs, schema).withColumnRenamed("id", "doc_id"), spark.createDataFrame(items, schema).withColumnRenamed("id", "item_id"))
    assert {tuple(r) for r in found.collect()} == want
    assert {(10 * n, n) for n in range(1, 17)} <= {w[:2] for w in want}


def test_masks_meet_every_stretch_with_two_words_replaced():
    for replaced in combinations(range(decontamination.STRETCH), decontamination.STRETCH - decontamination.LEAST_EQUAL):
        places = [(mask, i) for mask in decontamination.MASKS for i in range(decontamination.STRETCH - mask[-1])]
        assert any(all(i + m not in replaced for m in mask) for mask, i in places)


def test_licenses_by_sentence_order(spark, documents):
    s = licenses.SENTENCES
    bsd = ["redistribution", "source-notice", "binary-notice", "no-endorsement"]
    text = {name: s[name][0] for name in s}
    rows = [
        (50, "Some words\nReleased under the MIT License.", {"MIT"}),
        (51, "# " + text["permission"].replace(" software ", "\n# software ") + "\n\n" + text["keep-notice"], {"MIT"}),
        (52, "\n".join(f"{i}. {text[n]}" if i else text[n] for i, n in enumerate(bsd)), {"BSD-3-Clause"}),
        (53, " ".join(text[n] for n in bsd[:3]), {"BSD-2-Clause"}),
        (54, " ".join(text[n] for n in reversed(bsd)), set()),
        (55, "A licence is needed here. The license of the dog.", set()),
        (56, f"{text['gpl3-notice']} {text['cc-by-nc']}", {"GPL-3.0-only", "CC-BY-NC-4.0"}),
        (57, " ".join(text[n] for n in [*bsd, *bsd[:3]]), {"BSD-3-Clause", "BSD-2-Clause"}),
        (58, " ".join(text[n] for n in [*bsd[:3], *bsd]), {"BSD-3-Clause", "BSD-2-Clause"}),
        (59, " ".join(text[n] for n in [*bsd, *bsd]), {"BSD-3-Clause"}),
    ]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"))
    found = Counter((r.doc_id, r.license) for r in licenses.find_licenses(docs).collect())
    assert found == Counter((doc, name) for doc, _, names in rows for name in names)


def test_every_known_sentence_is_found_in_running_text(spark):
    """Alone and wrapped in comment lines, between other made-up sentences."""
    s = licenses.SENTENCES
    rows = []
    for license_, names in licenses.RULES:
        for k in range(max(len(s[n]) for n in names)):
            body = " ".join(s[n][min(k, len(s[n]) - 1)] for n in names)
            wrapped = "\n".join(f"# {line}" for line in textwrap.wrap(body, 60))
            rows += [(license_, f"Some words come first.\n{body}\nMore words follow."), (license_, f"x = 1;\n{wrapped}\n\ny = 2")]
    assert {n for _, names in licenses.RULES for n in names} == set(s)
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = sorted((r.doc_id, r.license) for r in licenses.find_licenses(docs).collect())
    assert found == [(i, license_) for i, (license_, _) in enumerate(rows)]


def test_endorsement_sentence_with_any_holder(spark):
    s = licenses.SENTENCES
    first = " ".join(s[n][0] for n in ("redistribution", "source-notice", "binary-notice"))
    # Made-up holders.
    holders = ["the University", "Example Inc.", "Example Labs, Inc.\n * ", "the copyright holders"]
    texts = [f"{first} {s['no-endorsement'][0].replace('the copyright holder', h)}" for h in holders]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()) == [(i, "BSD-3-Clause") for i in range(len(holders))]


def test_empty_tables(no_documents, documents, spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert quality.quality_verdicts(no_documents).count() == 0
    assert simhash.near_duplicates(no_documents).count() == 0
    assert decontamination.benchmark_overlaps(documents, none).count() == 0
    assert decontamination.benchmark_overlaps(no_documents, none).count() == 0
    assert licenses.find_licenses(no_documents).count() == 0


def test_pipeline_stages_keep_the_columns(spark, documents, no_documents, tmp_dir, tokenizers_dir):
    import corpus_pipeline

    no_documents.selectExpr("doc_id AS item_id", "text").write.parquet(f"{tmp_dir}/benchmark.parquet")
    rng = random.Random(12)
    text = prose(rng, 100)
    rows = [(500, text, "en", "a", 0), (501, text, "en", "a", 0), (502, prose(rng, 60), "en", "a", 0)]
    documents.select(no_documents.columns).union(spark.createDataFrame(rows, no_documents.schema)).write.parquet(f"{tmp_dir}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tmp_dir)
        assert docs.columns == no_documents.columns
    assert {r.doc_id for r in docs.collect()} == {500, 502}
    assert {r.doc_id for r in corpus_pipeline.run(spark, tmp_dir).collect()} == {500, 502}
