"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

Fingerprints within ``d`` bits of each other agree closely on at least one part of their
bits: if part ``i`` gets a threshold ``t_i`` and the sum of ``t_i + 1`` is ``d + 1``, some
part differs in at most ``t_i`` bits. Bits that vary together go into one part, and dynamic
programming hands out the thresholds so that the expected number of probes and comparisons
is smallest. Copies collapse into one fingerprint first, and each bucket reports only links
that connect something new, so a large group of near copies costs a few links per member.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.llm.components import components
from lotcast.llm.staging import corpus_table, staged, text_of

BITS = 64
SAMPLE = 20_000  # fingerprints that shape the search plan; results don't depend on them
SHARES = 32  # tasks that look up the smallest document of a large component
BUCKET = 4096  # larger buckets are compared block by block
PROBE_COST, CHECK_COST = 2.0, 0.02


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of the word shingles of a text, as a signed number."""
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # both ASCII only
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[: max(1, len(words) - shingle + 1)].tolist()
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends)], "<u8")
    total = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(0, dtype=np.uint32)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``bits`` (long) of every row; null and empty texts have no bits set."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    return text_of(docs).mapInArrow(scan, "doc_id long, bits long")


def correlated_parts(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bit positions into parts of like size, correlated bits together."""
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    bits -= bits.mean(0)
    norm = np.sqrt((bits**2).sum(0)) + 1e-9
    close = np.abs(bits.T @ bits) / np.outer(norm, norm)
    left, found = list(range(BITS)), []
    for k in range(parts):
        part = [left.pop(0)]
        while len(part) < BITS * (k + 1) // parts - BITS * k // parts:
            part.append(left.pop(int(np.argmax(close[np.ix_(left, part)].sum(1)))))
        found.append(sorted(part))
    return found


def _flips(part: list[int], threshold: int) -> list[int]:
    return [sum(1 << b for b in bits) for t in range(threshold + 1) for bits in combinations(part, t)]


def part_costs(sample: np.ndarray, part: list[int], total: int, most: int) -> list[float]:
    """Expected cost of thresholds -1, 0, 1 ... ``most`` for a part over all fingerprints."""
    mask = np.uint64(sum(1 << b for b in part))
    keys, count = np.unique(sample & mask, return_counts=True)
    costs, rate = [0.0], 0.0
    for threshold in range(most + 1):
        flips = _flips(part, threshold)
        for flip in flips[len(_flips(part, threshold - 1)) if threshold else 0 :]:
            other = keys ^ np.uint64(flip)
            at = np.minimum(np.searchsorted(keys, other), len(keys) - 1)
            rate += float((count * count[at] * (keys[at] == other)).sum())
        near = max(0.0, rate / len(sample) - 1) / len(sample) + 2.0 ** -len(part) * len(flips)
        costs.append(PROBE_COST * total * len(flips) + CHECK_COST * total**2 * near)
    return costs


def allocate(costs: list[list[float]], units: int) -> tuple[float, list[int]]:
    """Thresholds (-1 or more) with ``units`` = sum of threshold + 1 at the lowest cost."""
    best: list[tuple[float, list[int]] | None] = [(0.0, [])] + [None] * units
    for row in costs:
        best = [
            min(((best[u - k][0] + c, [*best[u - k][1], k - 1]) for k, c in enumerate(row) if k <= u and best[u - k]), default=None)
            for u in range(units + 1)
        ]
    return best[units] or (float("inf"), [])


def search_plan(sample: np.ndarray, total: int, distance: int) -> list[tuple[int, int]]:
    """(mask, flip) pairs: fingerprints within ``distance`` bits meet in the key
    ``(bits ^ flip) & mask`` for one of them."""
    options = []
    for parts in range(1 if distance < 2 else 2, distance + 2):
        cut = correlated_parts(sample, parts)
        cost, thresholds = allocate([part_costs(sample, p, total, min(2, distance)) for p in cut], distance + 1)
        options.append((cost, cut, thresholds))
    _, cut, thresholds = min(options)
    return [(sum(1 << b for b in p), flip) for p, t in zip(cut, thresholds) if t >= 0 for flip in _flips(p, t)]


def connecting_pairs(bucket: np.ndarray, bits: np.ndarray, own: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one bucket within ``distance``, without those whose ends earlier
    pairs already connect. Rows are sorted by bucket."""
    label = np.arange(len(bits))
    here = label[:-1][bucket[:-1] == bucket[1:]]
    left, right, step = [], [], 1
    while len(here):
        there = here + step
        close = (np.bitwise_count(bits[here] ^ bits[there]) <= distance) & (own[here] | own[there])
        a, b = here[close], there[close]
        new = label[a] != label[b]
        a, b = a[new], b[new]
        left.append(a)
        right.append(b)
        while len(a):  # merge the labels of what is now connected
            low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
            np.minimum.at(label, high, low)
            while (label != label[label]).any():
                label = label[label]
            open_ = label[a] != label[b]
            a, b = a[open_], b[open_]
        step += 1
        here = here[here + step < len(bits)]
        here = here[bucket[here] == bucket[here + step]]
    return (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right))


def near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``a``-``b`` between distinct fingerprints ``bits`` that connect all pairs
    within ``distance`` bits."""
    total = distinct.count()
    rows = distinct.orderBy(F.xxhash64("bits"), "bits").limit(SAMPLE).toPandas()
    sample = rows["bits"].to_numpy(np.int64).view(np.uint64)
    if total < 2:
        return distinct.select(F.col("bits").alias("a"), F.col("bits").alias("b")).limit(0)
    signed = [tuple(int(np.uint64(x).astype(np.int64)) for x in pair) for pair in search_plan(sample, total, distance)]
    probes = F.explode(F.array(*[F.struct(F.lit(m).alias("mask"), F.lit(f).alias("flip")) for m, f in signed]))
    keyed = distinct.select("bits", probes.alias("p")).select(
        "bits",
        (F.col("p.flip") == 0).alias("own"),
        F.xxhash64("p.mask", F.col("bits").bitwiseXOR(F.col("p.flip")).bitwiseAND(F.col("p.mask"))).alias("bucket"),
    )
    # A bucket above BUCKET rows is cut into blocks, and every pair of its blocks meets.
    large = keyed.groupBy("bucket").count().where(F.col("count") > BUCKET)
    large = large.select("bucket", F.ceil(F.col("count") / BUCKET).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("bits", F.lit(1)), F.col("blocks")).cast("int")
    cut = keyed.join(large, "bucket", "left").withColumn("other", F.explode(F.expr("sequence(0, coalesce(blocks, 1) - 1)")))
    cut = cut.withColumn("block", F.coalesce(block, F.lit(0)))
    pair = F.when(F.col("blocks").isNull(), F.col("bucket")).otherwise(F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")))
    cut = cut.select(pair.alias("bucket"), "bits", "own")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            frame = frame if held is None else pd.concat([held, frame])
            last = frame["bucket"].to_numpy() == frame["bucket"].iat[-1]
            held = frame[last]
            yield links(frame[~last])
        if held is not None:
            yield links(held)

    def links(frame: pd.DataFrame) -> pd.DataFrame:
        bits = frame["bits"].to_numpy()
        a, b = connecting_pairs(frame["bucket"].to_numpy(), bits.view(np.uint64), frame["own"].to_numpy(), distance)
        return pd.DataFrame({"a": bits[a], "b": bits[b]})

    return cut.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Documents are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest ``doc_id`` that links lead to. Null, empty and blank
    texts have fingerprint zero and are linked like any other. Shorter texts than a shingle
    count as one. Repeated rows return repeated rows; other columns are ignored.
    """
    marks = staged(fingerprints(docs, shingle))
    first = staged(marks.groupBy("bits").agg(F.min("doc_id").alias("first_doc")))
    roots = components(near_links(first.select("bits"), distance)).withColumnRenamed("node", "bits")
    linked = staged(first.join(roots, "bits").withColumn("share", F.pmod(F.xxhash64("bits", F.lit(2)), F.lit(SHARES)).cast("int")))
    lowest = linked.groupBy("root", "share").agg(F.min("first_doc").alias("low")).groupBy("root").agg(F.min("low").alias("low"))
    lowest = lowest.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    joined = linked.join(lowest, ["root", "share"]).select("bits", "low")
    group = first.join(joined, "bits", "left").select("bits", F.coalesce("low", "first_doc").alias("component_id"))
    return marks.join(group, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies among all documents: 4-word shingles, at most 4 bits apart."""
    return near_duplicates(corpus_table(spark, sf_dir, "documents"))
