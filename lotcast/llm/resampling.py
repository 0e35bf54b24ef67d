"""Draw the documents that look most like a target collection.

Importance resampling on hashed features: the runs of words of a text are hashed into
buckets, the logarithm of how much more often the target uses a bucket than the corpus is the
bucket's gain, and a document weighs the sum of its features' gains. Adding Gumbel noise to
the weights and keeping the highest draws documents in proportion to their importance.

Buckets are CRC-32 checksums, taken for all features of a batch at once. A checksum is the XOR
of what each byte contributes by its distance from the end, so a table of contributions and
one reduction over the spans of the features replace a loop over bytes. Longer spans are
folded a block at a time.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.llm.staging import corpus_table, numbered, text_of, written

BLOCK = 64  # bytes whose contributions the table holds
BATCH_BYTES = 2_000_000  # text hashed at a time
ONES = np.uint32(0xFFFFFFFF)

# Letters and digits of ASCII and every byte beyond it make up words; A-Z count as a-z.
_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint8)
IN_WORD = ((_BYTES >= ord("0")) & (_BYTES <= ord("9"))) | ((_BYTES >= ord("a")) & (_BYTES <= ord("z"))) | (_BYTES >= 0x80)


@functools.cache
def contributions() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds to the checksum by distance from the end and value, and the register
    after 0 to BLOCK zero bytes."""
    first = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        first = np.where(first & 1, first >> 1 ^ np.uint32(0xEDB88320), first >> 1).astype(np.uint32)
    table, zeros = [first], [ONES]
    for _ in range(BLOCK):
        table.append(table[-1] >> 8 ^ first[table[-1] & 0xFF])
        zeros.append(zeros[-1] >> 8 ^ first[zeros[-1] & 0xFF])
    return np.stack(table[:BLOCK]), np.array(zeros, np.uint32)


def _added(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """XOR of the contributions of each span of 1 to BLOCK bytes."""
    table, _ = contributions()
    opens = np.cumsum(sizes) - sizes
    step = np.arange(int(sizes.sum())) - np.repeat(opens, sizes)
    values = data[np.repeat(starts, sizes) + step]
    return np.bitwise_xor.reduceat(table[np.repeat(sizes, sizes) - 1 - step, values], opens)


def crc32_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of each span of ``data``; spans may overlap but not be empty."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    table, zeros = contributions()
    head = (sizes - 1) % BLOCK + 1
    register = _added(data, starts, head) ^ zeros[head]
    left = np.flatnonzero(sizes > BLOCK)
    at = starts + head
    while len(left):
        old = register[left]
        moved = table[BLOCK - 1, old & 0xFF]
        for byte in (1, 2, 3):
            moved = moved ^ table[BLOCK - 1 - byte, old >> np.uint32(8 * byte) & np.uint32(0xFF)]
        register[left] = moved ^ _added(data, at[left], np.full(len(left), BLOCK))
        at[left] += BLOCK
        left = left[at[left] < starts[left] + sizes[left]]
    return register ^ ONES


def hashed_features(data: np.ndarray, edges: np.ndarray, longest_run: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the features of texts that lie one after another in UTF-8, how many each
    text has, and its number of words. A feature is a run of up to ``longest_run`` words."""
    data = LOWER[data]
    word = np.concatenate([IN_WORD[data], [False]])
    border = np.zeros(len(word), bool)
    border[edges] = True
    before = np.concatenate([[False], word[:-1]])
    starts = np.flatnonzero(word & (~before | border))
    ends = np.flatnonzero(before & (~word | border))
    n_texts = len(edges) - 1
    owner = np.searchsorted(edges, starts, "right") - 1
    n_words = np.bincount(owner, minlength=n_texts)
    # The words again with one space between them, so that a run is one span.
    sizes = ends - starts
    begin = np.cumsum(sizes + 1) - sizes - 1
    line = np.full(int((sizes + 1).sum()), ord(" "), np.uint8)
    step = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    line[np.repeat(begin, sizes) + step] = data[np.repeat(starts, sizes) + step]
    found, owners = [], []
    for more in range(longest_run):
        first = np.arange(max(0, len(begin) - more))
        first = first[owner[first] == owner[first + more]]
        found.append(crc32_spans(line, begin[first], begin[first + more] + sizes[first + more] - begin[first]) % np.uint32(buckets))
        owners.append(owner[first])
    of = np.concatenate(owners)
    return np.concatenate(found)[np.argsort(of, kind="stable")] if longest_run > 1 else found[0], np.bincount(of, minlength=n_texts), n_words


def features(texts: DataFrame, longest_run: int, buckets: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and the features' buckets (packed unsigned
    integers) of rows of ``doc_id`` and ``text``."""
    kind = np.min_scalar_type(buckets - 1)

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, text = batch.column("doc_id"), batch.column("text").cast(pa.large_binary())
            data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
            edges = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
            at = 0
            while at < len(text):
                to = max(at + 1, int(np.searchsorted(edges, edges[at] + BATCH_BYTES, "right")) - 1)
                found, n_features, n_words = hashed_features(data[edges[at] : edges[to]], edges[at : to + 1] - edges[at], longest_run, buckets)
                ends = pa.array(np.concatenate([[0], np.cumsum(n_features)]) * kind.itemsize, pa.int32())
                packed = pa.Array.from_buffers(pa.binary(), to - at, [None, ends.buffers()[1], pa.py_buffer(found.astype(kind))])
                yield pa.RecordBatch.from_arrays([names.slice(at, to - at), pa.array(n_words), pa.array(n_features), packed], ["doc_id", "n_words", "n_features", "buckets"])
                at = to

    return texts.mapInArrow(hash_texts, "doc_id long, n_words long, n_features long, buckets binary")


def bucket_counts(hashed: DataFrame, buckets: int, name: str) -> DataFrame:
    """``bucket`` and how many features fall in it; buckets without any are left out. Tasks
    add up their own rows first."""
    kind = np.min_scalar_type(buckets - 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column("buckets"):
                total += np.bincount(np.frombuffer(packed.as_buffer(), kind), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    return hashed.select("buckets").mapInArrow(add_up, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias(name))


def gains(corpus: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """Gain of each bucket in thousandths: how much more likely it is in the target, one
    feature added to every bucket of both."""
    both = corpus.join(target, "bucket", "full").select("bucket", *[F.coalesce(n, F.lit(0)).alias(n) for n in ("s", "t")])
    table = np.zeros((buckets, 2))
    for row in both.collect():  # as many rows as buckets at most
        table[row.bucket] = row.s, row.t
    (s, t), (all_s, all_t) = table.T, table.sum(0)
    return np.floor(1000 * np.log((t + 1) * (all_s + buckets) / ((s + 1) * (all_t + buckets)))).astype(np.int64)


def weights(hashed: DataFrame, gain: np.ndarray) -> DataFrame:
    """``hashed`` with the sum of the gains of each document's features in place of them."""
    kind = np.min_scalar_type(len(gain) - 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = [int(gain[np.frombuffer(packed.as_buffer(), kind)].sum()) for packed in batch.column("buckets")]
            yield batch.drop_columns(["buckets"]).append_column("weight", pa.array(weight, pa.int64()))

    return hashed.mapInArrow(add_up, "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths that depends on the seed and the document's id alone."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int, longest_run: int = 1, buckets: int = 10_000, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of the documents with ``least_words`` words, ``percent`` in a hundred (rounded down) with the
    highest scores are drawn and ranked from 1, ties by smaller ``doc_id``; others have no rank.
    Null and empty texts have no features and weigh 0. Rows without a ``doc_id`` have no score and
    are never drawn. Repeated rows count each. ``target`` needs a column ``text``; without any
    text in it, rare features weigh more than common ones. Other columns are ignored.
    """
    hashed = written(features(text_of(docs), longest_run, buckets), "text-features")
    wanted = features(target.select(F.lit(0).cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")), longest_run, buckets)
    gain = gains(bucket_counts(hashed, buckets, "s"), bucket_counts(wanted, buckets, "t"), buckets)
    scored = weights(hashed, gain).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    fit = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    # Fit documents come first, so their places are their ranks.
    placed = numbered(scored.withColumn("fit", fit), [F.desc("fit"), F.desc("score"), F.asc("doc_id")], "place")
    drawn = placed.where("fit").count() * percent // 100
    rank = F.when(F.col("fit") & (F.col("place") < drawn), F.col("place") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tenth of the documents that resembles the benchmark's texts most."""
    return resample(corpus_table(spark, sf_dir, "documents"), corpus_table(spark, sf_dir, "benchmark"), percent=10)
