"""Encode texts to byte-level BPE token ids and decode ids to bytes, with array operations.

A text is cut into pre-tokens. Each distinct pre-token that is not a token itself becomes a
row of a padded matrix that holds only rows of similar length. In every round each row merges
its leftmost pair of lowest rank, found by hashed lookup for the whole matrix, and moves its
rest one place to the left; rows without a pair to merge leave the matrix.

The vocabulary is a file of ranks: a token in base64 and its rank on each line.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.llm.pretokens import REMEMBERED_WORDS, KeyTable, runs
from lotcast.llm.staging import corpus_table, text_of

# How the vocabulary's own tokenizer cuts texts.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.iinfo(np.int32).max
LONG_ROW = 256  # pre-tokens of more bytes are merged one by one
CELLS = 1 << 20  # of a matrix
PART_CHARS = 1_000_000  # of a very long text


class Vocabulary:
    """Token ids by the ranks of one file."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        # Any two tokens that stand side by side merge if their bytes together are a token.
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[self._key(left, right)] = rank
        self._pairs = KeyTable(len(pairs).bit_length() + 1)
        self._pairs.add(np.fromiter(pairs, np.uint64, len(pairs)))
        self._merged = np.array([*pairs.values(), NO_PAIR], np.int64)
        size = np.zeros(max(self.ranks.values()) + 1, np.int64)
        size[list(self.ranks.values())] = [len(t) for t in self.ranks]
        self.size, self.begin = size, np.cumsum(size) - size
        self.bytes = np.frombuffer(b"".join(sorted(self.ranks, key=self.ranks.get)), np.uint8)
        self._split = regex.compile(SPLIT)
        self._border = regex.compile(r"(?<=\S)(?=\s)")
        self._forget()

    def _forget(self) -> None:
        self._rows: dict[str, int] = {}
        self._ids = np.zeros(0, np.int32)
        self._sizes = np.zeros(0, np.int64)

    @staticmethod
    def _key(left, right):
        return (left << 32 | right) + 1

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; the padding -1 merges with nothing."""
        found = np.full(left.shape, NO_PAIR, np.int64)
        real = right >= 0
        rows = self._pairs.find(self._key(left[real], right[real]).astype(np.uint64))
        found[real] = self._merged[rows]
        return found

    def merge_matrix(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge the rows of a matrix padded with -1; yields row numbers and their symbols as
        rows finish."""
        rows = np.arange(len(symbols))
        ranks = self._ranks(symbols[:, :-1], symbols[:, 1:])
        while len(rows):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            least = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NO_PAIR)
            on = least != NO_PAIR
            if not on.all():
                yield rows[~on], symbols[~on]
                rows, symbols, ranks, at, least = rows[on], symbols[on], ranks[on], at[on], least[on]
                if not len(rows):
                    return
            line = np.arange(len(rows))
            symbols[line, at] = least
            symbols = _without(symbols, at + 1)
            ranks = _without(ranks, at)
            for place in (at - 1, at):
                inside = (place >= 0) & (place < ranks.shape[1])
                i, j = line[inside], place[inside]
                ranks[i, j] = self._ranks(symbols[i, j], symbols[i, j + 1])

    def merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """The same for one long row, all places of the lowest rank in one round.

        That equals merging them from left to right unless a merge makes a pair of lower rank;
        then the leftmost place alone is merged."""
        ranks = self._ranks(symbols[:-1], symbols[1:])
        while len(ranks) and (least := ranks.min()) != NO_PAIR:
            at = np.flatnonzero(ranks == least)
            opens = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            within = np.arange(len(at)) - np.repeat(opens, np.diff(opens, append=len(at)))
            at = at[within % 2 == 0]
            after = at[at + 2 < len(symbols)]
            lower = self._ranks(np.full(len(after), least), symbols[after + 2]).min(initial=NO_PAIR) < least
            merged, new = self._merge_at(symbols, ranks, at, least)
            if len(at) > 1 and (lower or new.min() < least):
                merged, new = self._merge_at(symbols, ranks, at[:1], least)
            symbols, ranks = merged, new
        return symbols

    def _merge_at(self, symbols: np.ndarray, ranks: np.ndarray, at: np.ndarray, rank: int) -> tuple[np.ndarray, np.ndarray]:
        symbols = symbols.copy()
        symbols[at] = rank
        symbols, ranks = np.delete(symbols, at + 1), np.delete(ranks, at)
        here = at - np.arange(len(at))
        place = np.concatenate([here - 1, here])
        place = place[(place >= 0) & (place < len(ranks))]
        ranks[place] = self._ranks(symbols[place], symbols[place + 1])
        return symbols, ranks

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Ids of each pre-token."""
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(words)
        lengths = np.array([len(w) for w in words], np.int64)
        for i in np.flatnonzero(lengths > LONG_ROW).tolist():
            out[i] = self.merge_long(self.single[np.frombuffer(words[i], np.uint8)])
        width = 2
        while width <= LONG_ROW:
            bucket = np.flatnonzero((lengths <= width) & (lengths > (width // 2 if width > 2 else 0)))
            for first in range(0, len(bucket), CELLS // width):
                some = bucket[first : first + CELLS // width]
                raw = np.frombuffer(b"".join(words[i].ljust(width, b"\0") for i in some.tolist()), np.uint8).reshape(-1, width)
                symbols = np.where(np.arange(width) < lengths[some, None], self.single[raw], -1)
                for rows, merged in self.merge_matrix(symbols):
                    for row, line, size in zip(some[rows].tolist(), merged, (merged >= 0).sum(1).tolist()):
                        out[row] = line[:size]
            width *= 2
        return out

    def _learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self._rows]
        coded = [w.encode("utf-8", "surrogatepass") for w in new]
        found = [None if (rank := self.ranks.get(w)) is None else np.array([rank]) for w in coded]
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(rest, self.merge([coded[i] for i in rest])):
            found[i] = ids
        self._rows.update(zip(new, range(len(self._rows), len(self._rows) + len(new))))
        self._ids = np.concatenate([self._ids, *found]).astype(np.int32)
        self._sizes = np.concatenate([self._sizes, np.array([len(x) for x in found], np.int64)])

    def _parts(self, text: str) -> Iterator[str]:
        """A very long text in parts that end where a pre-token always ends: before a blank
        that follows another character."""
        at = 0
        while len(text) - at > PART_CHARS and (cut := self._border.search(text, at + PART_CHARS)):
            yield text[at : cut.start()]
            at = cut.start()
        yield text[at:]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and how many each has."""
        ids, sizes = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        parts = ((i, part) for i, text in enumerate(texts) for part in self._parts(text))
        for group in itertools.batched(parts, 1 if any(len(t) > PART_CHARS for t in texts) else max(1, len(texts))):
            cut = [self._split.findall(part) for _, part in group]
            words = list(itertools.chain.from_iterable(cut))
            if len(self._rows) > REMEMBERED_WORDS:
                self._forget()
            self._learn(set(words))
            rows = np.fromiter(map(self._rows.__getitem__, words), np.int64, len(words))
            size = self._sizes[rows]
            upto = np.concatenate([[0], np.cumsum(size)])
            begin = np.cumsum(self._sizes) - self._sizes
            ids.append(self._ids[np.repeat(begin[rows] - upto[:-1], size) + np.arange(upto[-1])])
            edge = upto[np.cumsum([0, *map(len, cut)])]
            np.add.at(sizes, [i for i, _ in group], np.diff(edge))
        return np.concatenate(ids), sizes

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of runs of ids, one after another, and how many each run has."""
        size = self.size[ids]
        upto = np.concatenate([[0], np.cumsum(size)])
        data = self.bytes[np.repeat(self.begin[ids] - upto[:-1], size) + np.arange(upto[-1])]
        return data, np.diff(upto[np.concatenate([[0], np.cumsum(sizes)])])


def _without(matrix: np.ndarray, column: np.ndarray) -> np.ndarray:
    """``matrix`` less one cell of each row."""
    keep = np.arange(matrix.shape[1]) != column[:, None]
    return matrix[keep].reshape(len(matrix), -1)


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The worker's vocabulary of a rank file; it is kept between tasks."""
    return Vocabulary(path)


def _edges(sizes: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of each document's whole text.

    Ids equal those of the ``tiktoken`` library for the same ranks and split pattern without
    special tokens. A null or empty text has an empty array; repeated rows are encoded each;
    other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(ranks)
        for batch in batches:
            names, texts = batch.column("doc_id"), batch.column("text").to_pylist()
            at = 0
            for run in runs(texts):
                ids, sizes = words.encode(run)
                lists = pa.ListArray.from_arrays(_edges(sizes), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([names.slice(at, len(run)), lists], ["doc_id", "ids"])
                at += len(run)

    return text_of(docs).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``content``, the bytes that the ids stand for; null ids give
    empty content."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids = rows.column("ids")
                flat = ids.flatten().to_numpy(zero_copy_only=False)
                data, sizes = words.decode(flat, ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                content = pa.Array.from_buffers(pa.binary(), len(ids), [None, _edges(sizes).buffers()[1], pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), ids, content], ["doc_id", "ids", "content"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, content binary")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens of every document by the 50k vocabulary for many languages, with
    digests of its ids and of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = decode_documents(encode_documents(corpus_table(spark, sf_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("content", 256).alias("decoded_sha256"),
    )
