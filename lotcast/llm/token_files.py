"""Store token ids compressed by a grammar, with access to any document or token range.

A shard holds consecutive documents in ascending ``doc_id`` order. Re-Pair shortens its id
sequence: frequent pairs of neighbouring symbols are replaced by new symbols, again and
again, and each replacement becomes a rule. Each pass replaces all pairs that are at least a
quarter as frequent as the most frequent one, so a few passes reach the rare pairs. No rule spans
a document border. With each rule's expansion length a reader skips to a token without
expanding what stands before it.

Shards are rows of a Parquet table, so Spark commits them whole, on any file system.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotcast.llm import pretokens
from lotcast.llm.staging import corpus_table, text_of
from lotcast.session import job_folder

SHARD_TOKENS = 1_000_000
# A rule takes 12 bytes (two symbols and a length) and each use saves a symbol of 4 bytes, so it
# pays for itself from the fourth use.
LEAST_REPEATS = 4

SHARDS = (
    "part int, shard int, first_doc long, last_doc long, n_tokens long, start long, doc_ids binary, doc_tokens binary,"
    " doc_symbols binary, first_rule int, rules binary, rule_lengths binary, symbols binary"
)


def shorten(ids: np.ndarray, ends: np.ndarray, first_rule: int, least: int = LEAST_REPEATS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: symbols, ``ends`` of the symbols, and rules (left, right) in order.

    ``ends`` marks the last id of each document. Rule ``k`` is the symbol ``first_rule + k``.
    """
    symbols, ends = ids.astype(np.int64), ends.copy()
    rules = np.zeros((0, 2), np.int64)
    # Once all pairs down to the least count are replaced, only pairs with a newer symbol can
    # reach it again, so later passes look at those alone.
    newer = 0
    while len(symbols) > 1:
        pairs = (symbols[:-1] << 32) | symbols[1:]
        places = np.flatnonzero(~ends[:-1] & ((symbols[:-1] >= newer) | (symbols[1:] >= newer)) if newer else ~ends[:-1])
        pairs = pairs[places]
        ordered = np.sort(pairs)
        edge = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])) if len(ordered) else np.zeros(1, np.int64)
        repeats = np.diff(edge)
        if not len(repeats) or repeats.max() < least:
            break
        enough = max(least, repeats.max() // 4)
        chosen = ordered[edge[:-1][repeats >= enough]]
        if enough == least:
            newer = first_rule + len(rules)
        # A small table of hashed pairs rules out most places before the exact lookup.
        slot = lambda x: (x.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 20)
        table = np.zeros(1 << 20, bool)
        table[slot(chosen)] = True
        likely = np.flatnonzero(table[slot(pairs)])
        rule = np.minimum(np.searchsorted(chosen, pairs[likely]), len(chosen) - 1)
        exact = chosen[rule] == pairs[likely]
        at, rule = places[likely[exact]], rule[exact]
        # Of matches that overlap, every second one from the left is replaced.
        opens = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        within = np.arange(len(at)) - np.repeat(opens, np.diff(opens, append=len(at)))
        at, rule = at[within % 2 == 0], rule[within % 2 == 0]
        used, number = np.unique(rule, return_inverse=True)
        symbols[at] = first_rule + len(rules) + number
        ends[at] = ends[at + 1]
        rules = np.concatenate([rules, np.stack([chosen[used] >> 32, chosen[used] & 0xFFFFFFFF], 1)])
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols, ends = symbols[stays], ends[stays]
    return symbols, ends, rules


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """Number of ids that each rule stands for."""
    sizes = [0] * len(rules)
    for k, (a, b) in enumerate(rules.tolist()):
        sizes[k] = (sizes[a - first_rule] if a >= first_rule else 1) + (sizes[b - first_rule] if b >= first_rule else 1)
    return np.array(sizes, np.int64)


class Grammar:
    """Expands the symbols of one shard."""

    def __init__(self, rules: np.ndarray, lengths: np.ndarray, first_rule: int):
        self.first, self.lengths = first_rule, lengths
        self.begin = np.cumsum(lengths) - lengths
        self.flat = np.zeros(int(lengths.sum()), np.uint32)
        begin, size = self.begin.tolist(), lengths.tolist()
        for k, pair in enumerate(rules.tolist()):
            at = begin[k]
            for symbol in pair:
                if symbol < first_rule:
                    self.flat[at] = symbol
                    at += 1
                else:
                    j = symbol - first_rule
                    self.flat[at : at + size[j]] = self.flat[begin[j] : begin[j] + size[j]]
                    at += size[j]

    def sizes(self, symbols: np.ndarray) -> np.ndarray:
        out = np.ones(len(symbols), np.int64)
        rule = symbols >= self.first
        out[rule] = self.lengths[symbols[rule] - self.first]
        return out

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        size = self.sizes(symbols)
        upto = np.cumsum(size) - size
        out = np.repeat(symbols, size)
        rule = symbols >= self.first
        at = np.repeat(rule, size)
        shift = np.repeat(self.begin[symbols[rule] - self.first] - upto[rule], size[rule])
        out[at] = self.flat[np.flatnonzero(at) + shift]
        return out.astype("<u4")

    def part(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of what the symbols stand for; others aren't expanded."""
        upto = np.cumsum(self.sizes(symbols))
        a, b = np.searchsorted(upto, start, "right"), np.searchsorted(upto, stop) + 1
        skipped = int(upto[a - 1]) if a else 0
        return self.expand(symbols[a:b])[start - skipped : stop - skipped]


def _shard(part: int, number: int, start: int, docs: list[int], ids: list[np.ndarray]) -> list:
    sizes = np.array([len(x) for x in ids], np.int64)
    flat = np.concatenate(ids)
    ends = np.zeros(len(flat), bool)
    ends[np.cumsum(sizes) - 1] = True
    first_rule = int(flat.max()) + 1
    symbols, ends, rules = shorten(flat, ends, first_rule)
    per_doc = np.diff(np.flatnonzero(ends), prepend=-1)
    return [
        part, number, docs[0], docs[-1], len(flat), start, np.array(docs, "<i8").tobytes(), sizes.astype("<i8").tobytes(),
        per_doc.astype("<i8").tobytes(), first_rule, rules.astype("<u4").tobytes(),
        rule_lengths(rules, first_rule).astype("<u4").tobytes(), symbols.astype("<u4").tobytes(),
    ]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode whole texts, close each with ``end_id`` and write shards in ``doc_id`` order.

    A null or empty text is the end id alone. Rows that share a ``doc_id`` are stored next
    to each other. Other columns are ignored; an empty table gives an empty folder of shards.
    """
    kinds = (pa.int32(), pa.int32(), *[pa.int64()] * 4, *[pa.binary()] * 3, pa.int32(), *[pa.binary()] * 3)
    names = [column.split()[0] for column in SHARDS.split(",")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = pretokens.encoder(tokenizer), np.array([end_id], np.uint32)
        part, number, start = TaskContext.get().partitionId(), 0, 0
        held: tuple[list[int], list[np.ndarray]] = ([], [])
        size = 0

        def flush() -> pa.RecordBatch:
            row = _shard(part, number, start, *held)
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds)], names)

        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                held[0].append(doc)
                held[1].append(np.concatenate([ids, end]))
                size += len(ids) + 1
                if size >= shard_tokens:
                    yield flush()
                    number, start, size, held = number + 1, start + size, 0, ([], [])
        if size:
            yield flush()

    ordered = text_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SHARDS).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str, doc_ids: tuple[int, int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit) of each stored document, or of those in an inclusive
    range of ids; only shards that hold some of the range are read."""
    shards = spark.read.schema(SHARDS).parquet(path)
    # One row per written partition.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before.alias("before"))
    if doc_ids:
        shards = shards.where((F.col("first_doc") <= doc_ids[1]) & (F.col("last_doc") >= doc_ids[0]))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                docs, sizes, used = (np.frombuffer(row[n], "<i8") for n in ("doc_ids", "doc_tokens", "doc_symbols"))
                rules = np.frombuffer(row["rules"], "<u4").astype(np.int64).reshape(-1, 2)
                lengths = np.frombuffer(row["rule_lengths"], "<u4").astype(np.int64)
                grammar = Grammar(rules, lengths, row["first_rule"])
                symbols = np.frombuffer(row["symbols"], "<u4").astype(np.int64)
                wanted = np.ones(len(docs), bool) if doc_ids is None else (docs >= doc_ids[0]) & (docs <= doc_ids[1])
                ids = grammar.expand(symbols[np.repeat(wanted, used)]).tobytes()
                start = row["before"] + row["start"] + np.cumsum(sizes) - sizes
                edge = np.concatenate([[0], np.cumsum(sizes[wanted])]).tolist()
                cut = [ids[4 * a : 4 * b] for a, b in zip(edge, edge[1:])]
                columns = [pa.array(docs[wanted]), pa.array(start[wanted]), pa.array(sizes[wanted]), pa.array(cut, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    return shards.join(parts, "part").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def stored_document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' ids (50k byte vocabulary, end id 2), read them back and return
    each one's place, length and checksum."""
    path = job_folder(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(corpus_table(spark, sf_dir, "documents"), path, tokenizer, end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
