"""Matrix encoding against the tiktoken library, and decoding as a round trip."""

import hashlib
import os
import random

import pytest
import tiktoken

from lotcast.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks(tokenizers_dir):
    return os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs.vocabulary(ranks).ranks, special_tokens={})


def made_up_texts():
    rng = random.Random(2)
    letters = ["abcdeinrst AEIO'", "aab", "ab　 \x1c\x85\n\t1²", "漢字仮名éßñ😀 ", "".join(map(chr, range(0x20, 0x7F)))]
    yield from ("".join(rng.choices(rng.choice(letters), k=rng.randint(0, 700))) for _ in range(1500))
    yield from ["", " ", "a" * 5000, " " * 5000 + "b", "word " * 3000, "x", "don't we'll I'M"]


def test_ids_equal_the_librarys(ranks, library):
    texts, words = list(made_up_texts()), byte_pairs.Vocabulary(ranks)
    ids, sizes = words.encode(texts)
    data, n_bytes = words.decode(ids, sizes)
    at = start = 0
    for text, n, size in zip(texts, sizes.tolist(), n_bytes.tolist()):
        assert ids[at : at + n].tolist() == library.encode_ordinary(text), repr(text)
        assert data[start : start + size].tobytes() == text.encode()
        at, start = at + n, start + size


def test_very_long_texts_are_cut_at_token_borders(ranks, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "PART_CHARS", 40)
    text = "It's  one \n\n two  333 ...   four\t five!  " * 50 + "x" * 100
    ids, _ = byte_pairs.Vocabulary(ranks).encode(["short", text, ""])
    assert ids.tolist() == library.encode_ordinary("short") + library.encode_ordinary(text)


def test_documents_round_trip(documents, odd_texts, ranks, library):
    encoded = byte_pairs.encode_documents(documents, ranks)
    rows = byte_pairs.decode_documents(encoded, ranks).collect()
    want = [(i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in [*odd_texts, odd_texts[-1]]]
    assert sorted((r.doc_id, list(r.ids), bytes(r.content)) for r in rows) == sorted(want)


def test_digests(spark, library, tmp_dir):
    texts = [(1, "Made-up text, twice: é"), (2, None), (3, "")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    sha = lambda data: hashlib.sha256(data).hexdigest()
    for row in byte_pairs.encoded_documents(spark, tmp_dir).collect():
        text = dict(texts)[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert tuple(row)[1:] == (len(ids), sha(",".join(map(str, ids)).encode()), sha(text.encode()))


def test_no_documents(no_documents, ranks):
    assert byte_pairs.decode_documents(byte_pairs.encode_documents(no_documents, ranks), ranks).count() == 0
