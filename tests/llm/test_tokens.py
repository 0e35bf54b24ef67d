import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from lotcast.llm import packing, pretokens, token_counts, token_files

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@pytest.mark.parametrize("name", FILES)
def test_ids_equal_the_librarys(tokenizers_dir, name):
    pieces = ["'s", "'S", "'re", "'ll", "'", " ", "  ", "\n", "\t", "a", "B", "é", "1", "22", "²", "!", "<|endoftext|>", "’", "İ", "Σ", "漢", "😀",
              "\xa0", "x'd", "\r\n", "it's", "\x1c", "́", "ñ", "…", "\x00", "￿"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(5000)] + [None, "", "a" * 1000]
    path = os.path.join(tokenizers_dir, name)
    library = Tokenizer.from_file(path)
    for text, ids in zip(texts, pretokens.Encoder(path).encode(texts)):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)


def checksums(texts, library, end):
    for doc, text in sorted(texts):
        yield doc, np.array([*library.encode(text or "", add_special_tokens=False).ids, *end], "<u4")


def test_packed_pieces_hold_every_token_once(documents, odd_texts, tokenizers_dir):
    path = os.path.join(tokenizers_dir, FILES[0])
    rows = packing.pack_documents(documents, path, capacity=64).toPandas()
    want = Counter()
    for doc, ids in checksums([*odd_texts, odd_texts[-1]], Tokenizer.from_file(path), [0]):
        for k, start in enumerate(range(0, len(ids), 64)):
            piece = ids[start : start + 64]
            want[(doc, k, start, len(piece), zlib.crc32(piece.tobytes()))] += 1
    assert Counter(rows[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == want
    rows = rows.sort_values(["sequence_id", "offset"])
    grouped = rows.groupby("sequence_id")["length"]
    assert (rows["offset"] == grouped.cumsum() - rows["length"]).all() and grouped.sum().max() <= 64


def test_plan_is_close_to_the_bound_and_beats_best_fit():
    lengths = np.random.default_rng(1).integers(500, 1030, 3000)
    histogram = Counter(lengths.tolist())
    groups = packing.plan_sequences(histogram, 2048)
    held = Counter()
    for group in groups:
        assert sum(n * c for n, c in group.content) + group.free == 2048 and group.free >= 0
        for n, c in group.content:
            held[n] += c * group.times
    plain = packing.best_fit([], np.array(list(histogram)), np.array(list(histogram.values())), 2048)
    assert held == histogram
    assert math.ceil(lengths.sum() / 2048) <= sum(g.times for g in groups) < sum(g.times for g in plain)


def test_knapsack_equals_brute_force():
    rng = np.random.default_rng(5)
    for _ in range(30):
        lengths, counts, prices = rng.permutation(np.arange(1, 12))[:4], rng.integers(1, 4, 4), rng.random(4)
        chosen = packing.dearest(prices, lengths, counts, 20)
        grid = np.stack(np.meshgrid(*[np.arange(c + 1) for c in counts]), -1).reshape(-1, 4)
        assert (chosen <= counts).all() and (chosen * lengths).sum() <= 20
        assert (chosen * prices).sum() == pytest.approx((grid @ prices)[grid @ lengths <= 20].max())


def test_token_counts_equal_the_librarys(documents, odd_texts, tokenizers_dir):
    path = os.path.join(tokenizers_dir, FILES[1])
    library = Tokenizer.from_file(path)
    rows = token_counts.count_tokens(documents, path, block_chars=100).collect()
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in [*odd_texts, odd_texts[-1]]]
    assert sorted(map(tuple, rows)) == sorted(want)


def test_token_files_round_trip(spark, documents, odd_texts, tokenizers_dir, tmp_dir):
    path = os.path.join(tokenizers_dir, FILES[1])
    token_files.write_token_files(documents, f"{tmp_dir}/all", path, end_id=2, shard_tokens=50)
    rows = token_files.read_token_files(spark, f"{tmp_dir}/all").orderBy("start").collect()
    start = 0
    for row, (doc, ids) in zip(rows, checksums([*odd_texts, odd_texts[-1]], Tokenizer.from_file(path), [2]), strict=True):
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (doc, start, len(ids), ids.tobytes())
        start += len(ids)
    some = token_files.read_token_files(spark, f"{tmp_dir}/all", (4, 6)).orderBy("start").collect()
    assert some == [r for r in rows if 4 <= r.doc_id <= 6]


def test_rules_from_the_fourth_use():
    """Made-up ids: one pair occurs four times and one three times, the rest once."""
    ids = np.array([1, 2, 10, 1, 2, 11, 1, 2, 12, 1, 2, 3, 4, 13, 3, 4, 14, 3, 4], np.uint32)
    symbols, _, rules = token_files.shorten(ids, np.arange(len(ids)) == len(ids) - 1, 20)
    assert rules.tolist() == [[1, 2]] and len(symbols) == len(ids) - 4


def test_grammar_shortens_and_reads_any_range():
    ids = np.tile(np.array([5, 5, 5, 7, 8, 7, 8, 9], np.uint32), 500)
    ends = np.zeros(len(ids), bool)
    ends[[1000, len(ids) - 1]] = True
    symbols, kept, rules = token_files.shorten(ids, ends, 10)
    grammar = token_files.Grammar(rules, token_files.rule_lengths(rules, 10), 10)
    assert len(symbols) < len(ids) / 8 and kept.sum() == 2
    assert (grammar.expand(symbols) == ids).all()
    for a, b in ((0, 1), (17, 900), (3999, 4000), (5, 5)):
        assert (grammar.part(symbols, a, b) == ids[a:b]).all()


def test_empty_tables(spark, no_documents, tokenizers_dir, tmp_dir):
    path = os.path.join(tokenizers_dir, FILES[1])
    assert packing.pack_documents(no_documents, path).count() == 0
    assert token_counts.count_tokens(no_documents, path).count() == 0
    token_files.write_token_files(no_documents, f"{tmp_dir}/none", path, end_id=2)
    assert token_files.read_token_files(spark, f"{tmp_dir}/none").count() == 0
