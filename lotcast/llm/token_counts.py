"""Count the tokens of every document without producing token ids.

A BPE tokenizer merges inside pre-tokens only, so a document's count is the sum over its
pre-tokens of their piece counts. One pass writes, for each block of documents, how often
each document uses each distinct pre-token. The pre-tokens of all blocks meet by value and
are counted once each, and the counts return to their block, where they are multiplied with
the frequencies. What is shuffled are the distinct pre-tokens of large blocks, not words.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.llm import pretokens
from lotcast.llm.staging import corpus_table, text_of, written

BLOCK_CHARS = 32_000_000  # bounds a block's memory: a few bytes for each character

BLOCKS = "block long, doc_id array<long>, n_bytes array<long>, n_words array<int>, word_ids binary, repeats binary, words array<string>"


class Block:
    """Pre-token frequencies of a run of documents."""

    def __init__(self) -> None:
        self.docs: list[int] = []
        self.n_bytes: list[int] = []
        self.chars = 0
        self.owner: list[np.ndarray] = []
        self.word: list[np.ndarray] = []
        self.repeats: list[np.ndarray] = []
        self.known: dict[int | str, int] = {}
        self.words: list[str] = []

    def add(self, encoder: pretokens.Encoder, docs: list[int], texts: list[str]) -> None:
        words, covered = encoder.splitter.cut(texts)
        code, keys = pd.factorize(words.keys)
        first = np.zeros(len(keys), np.int64)
        first[code[::-1]] = np.arange(len(code))[::-1]
        rows = np.fromiter((self._row(k, words, i) for k, i in zip(keys.tolist(), first.tolist())), np.int64, len(keys))
        pairs, repeats = np.unique((words.owner << 32) + rows[code], return_counts=True)
        self._put(pairs >> 32, pairs & 0xFFFFFFFF, repeats)
        for i in np.flatnonzero(~covered).tolist():
            found = Counter(encoder.words(texts[i]))
            for word in found:
                if word not in self.known:
                    self.known[word] = len(self.words)
                    self.words.append(word)
            at = np.array([self.known[w] for w in found], np.int64)
            self._put(np.full(len(at), i), at, np.array(list(found.values()), np.int64))
        self.docs += docs
        self.n_bytes += [len(t.encode("utf-8", "surrogatepass")) for t in texts]
        self.chars += sum(map(len, texts))

    def _row(self, key: int, words: pretokens.Words, i: int) -> int:
        row = self.known.get(key)
        if row is None:
            row = self.known[key] = len(self.words)
            self.words.append(words.text(i))
        return row

    def _put(self, owner: np.ndarray, word: np.ndarray, repeats: np.ndarray) -> None:
        self.owner.append((owner + len(self.docs)).astype(np.int32))
        self.word.append(word.astype(np.int32))
        self.repeats.append(repeats.astype(np.int32))

    def row(self, number: int) -> dict:
        owner, word, repeats = (np.concatenate([np.zeros(0, np.int32), *x]) for x in (self.owner, self.word, self.repeats))
        order = np.lexsort((word, owner))
        return {
            "block": number, "doc_id": self.docs, "n_bytes": self.n_bytes,
            "n_words": np.bincount(owner, minlength=len(self.docs)),
            "word_ids": _squeeze(word[order]), "repeats": _squeeze(repeats[order]), "words": self.words,
        }


def _squeeze(values: np.ndarray) -> bytes:
    raw = values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()  # like bytes side by side
    return len(values).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _unsqueeze(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    raw = pa.decompress(data[8:], size * 4, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(4, size).T).view("<u4").ravel()


def frequency_blocks(docs: DataFrame, tokenizer: str, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per block of documents: its distinct pre-tokens, and for each document the
    numbers of those it uses with their repeats."""
    schema = docs.sparkSession.createDataFrame([], BLOCKS)
    arrow = pa.schema([("block", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("n_bytes", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int32())), ("word_ids", pa.binary()), ("repeats", pa.binary()), ("words", pa.list_(pa.string()))])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pretokens.encoder(tokenizer)
        number, block = TaskContext.get().partitionId() << 32, Block()
        for batch in batches:
            names, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            at = 0
            for run in pretokens.runs(texts):
                block.add(encoder, names[at : at + len(run)], run)
                at += len(run)
                if block.chars >= block_chars:
                    yield pa.RecordBatch.from_pylist([block.row(number)], arrow)
                    number, block = number + 1, Block()
        if block.docs:
            yield pa.RecordBatch.from_pylist([block.row(number)], arrow)

    return text_of(docs).mapInArrow(gather, schema.schema)


def count_tokens(docs: DataFrame, tokenizer: str, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` (long) of each document.

    Counts equal the ``tokenizers`` library's for the file without added special tokens; a
    special string inside a text is one token, as the library has it. A null text counts as
    empty: 0 bytes, 0 tokens. Repeated rows are counted each; other columns are ignored.
    """
    blocks = written(frequency_blocks(docs, tokenizer, block_chars), "token-counts")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, known = pretokens.encoder(tokenizer), {}
        for frame in frames:
            code, words = pd.factorize(frame["word"])
            new = [w for w in words if w not in known]
            known.update(zip(new, encoder.sizes(new).tolist()))
            size = np.array([known[w] for w in words], np.int32)
            yield pd.DataFrame({"block": frame["block"], "at": frame["at"], "pieces": size[code]})

    # All rows of one pre-token meet in one task; a pre-token has one row for each block.
    uses = blocks.select("block", F.posexplode("words").alias("at", "word")).repartition("word")
    pieces = uses.mapInPandas(count, "block long, at int, pieces int")
    # A block's list is as long as its own list of distinct pre-tokens.
    back = pieces.groupBy("block").agg(F.collect_list(F.struct("at", "pieces")).alias("pieces"))
    back = back.select("block", F.col("pieces.at").alias("at"), F.col("pieces.pieces").alias("pieces"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = {n: batch.column(n).slice(row, 1) for n in batch.schema.names}
                docs_, n_bytes, n_words, at, pieces = (value[n].flatten().to_numpy(zero_copy_only=False) for n in ("doc_id", "n_bytes", "n_words", "at", "pieces"))
                size = np.zeros(len(at), np.int64)
                size[at.astype(np.int64)] = pieces
                used = size[_unsqueeze(value["word_ids"][0].as_py())] * _unsqueeze(value["repeats"][0].as_py())
                upto = np.concatenate([[0], np.cumsum(used)])
                edge = np.concatenate([[0], np.cumsum(n_words)]).astype(np.int64)
                total = upto[edge[1:]] - upto[edge[:-1]]
                yield pa.RecordBatch.from_arrays([pa.array(docs_, pa.int64()), pa.array(n_bytes, pa.int64()), pa.array(total, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    joined = blocks.drop("words").join(back, "block", "left")
    return joined.mapInArrow(add_up, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, sf_dir: str, limit: int = 1024) -> DataFrame:
    """Tokens of every document by the 50k byte vocabulary, and whether they exceed a
    context of 1024."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(corpus_table(spark, sf_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
