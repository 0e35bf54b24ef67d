"""Pack tokenised documents into training sequences of a fixed length.

Which lengths share a sequence is decided on the length histogram, which has at most
``capacity`` entries however many documents there are. A *configuration* says how many
pieces of each length one sequence holds. The fewest sequences that cover the histogram
form a linear program over configurations; multiplicative weights solve it approximately:
each length has a price, a knapsack finds the dearest configuration that fits, and lengths
that it covers become cheaper. The mix is rounded down to whole sequences and what remains
is packed best-fit decreasing, again on the histogram. Spark then numbers the pieces of
each length and looks up their places, so nothing but the histogram reaches the driver.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.llm import pretokens
from lotcast.llm.staging import corpus_table, staged, text_of

PRICING_ROUNDS = 128
LEARNING_RATE = 0.5
RANK_BITS = 42  # pieces of one length: up to four million million

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of each document, closed by ``end_id`` and cut into pieces.

    ``ids`` holds little-endian unsigned 32-bit ids. Only documents above ``capacity``
    tokens are cut; their last piece may be shorter. A null or empty text is one piece
    holding the end id. Repeated rows give repeated pieces; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pretokens.encoder(tokenizer)
        end = np.array([end_id], np.uint32)
        for batch in batches:
            names, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            at = 0
            for run in pretokens.runs(texts):
                rows = []
                for doc, ids in zip(names[at:], encoder.encode(run)):
                    ids = np.concatenate([ids, end])
                    for k, start in enumerate(range(0, len(ids), capacity)):
                        piece = ids[start : start + capacity]
                        rows.append((doc, k, start, len(piece), piece.astype("<u4").tobytes()))
                at += len(run)
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return text_of(docs).mapInArrow(encode, PIECES)


@dataclass
class Group:
    """``times`` sequences that hold the same lengths: (length, copies) pairs."""

    content: list[tuple[int, int]]
    free: int
    times: int


def dearest(prices: np.ndarray, lengths: np.ndarray, counts: np.ndarray, capacity: int) -> np.ndarray:
    """Bounded knapsack: copies of each length with the highest total price that fit."""
    best = np.zeros(capacity + 1)
    took, items = [], []
    for i, (size, most) in enumerate(zip(lengths.tolist(), np.minimum(counts, capacity // lengths).tolist())):
        copies = 1
        while most > 0:  # bundles of 1, 2, 4 ... copies reach every number of copies
            copies = min(copies, most)
            most -= copies
            width = copies * size
            with_it = best[: capacity + 1 - width] + copies * prices[i]
            better = with_it > best[width:]
            best[width:] = np.where(better, with_it, best[width:])
            took.append((width, better))
            items.append((i, copies))
            copies *= 2
    chosen = np.zeros(len(lengths), np.int64)
    room = capacity
    for (i, copies), (width, better) in zip(reversed(items), reversed(took)):
        if room >= width and better[room - width]:
            chosen[i] += copies
            room -= width
    return chosen


def configuration_mix(lengths: np.ndarray, counts: np.ndarray, capacity: int, rounds: int) -> list[tuple[np.ndarray, float]]:
    """Configurations with fractional multiplicities that together hold each length about
    as often as it occurs."""
    covered = np.zeros(len(lengths))
    found: list[tuple[np.ndarray, float]] = []
    share = counts.sum() and (lengths * counts).sum() / capacity / rounds
    for _ in range(rounds):
        behind = covered / counts
        prices = lengths * np.exp(-LEARNING_RATE * rounds / 10 * (behind - behind.min()))
        chosen = dearest(prices, lengths, counts, capacity)
        times = min(share, (counts[chosen > 0] / chosen[chosen > 0]).min())
        covered += chosen * times
        found.append((chosen, times))
    return found


def best_fit(groups: list[Group], lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[Group]:
    """Pack a histogram best-fit decreasing, first into what ``groups`` have free."""
    for size, left in sorted(zip(lengths.tolist(), counts.tolist()), reverse=True):
        for group in sorted((g for g in groups if g.free >= size), key=lambda g: g.free):
            if not left:
                break
            copies = group.free // size
            full = min(group.times, left // copies)
            left -= full * copies
            rest = group.times - full
            if rest and left:  # one sequence takes the last copies
                groups.append(Group([*group.content, (size, left)], group.free - left * size, 1))
                left, rest = 0, rest - 1
            if rest:
                groups.append(Group(list(group.content), group.free, rest))
            group.times = full
            group.content = [*group.content, (size, copies)]
            group.free -= copies * size
        groups = [g for g in groups if g.times]
        copies = capacity // size
        if left // copies:
            groups.append(Group([(size, copies)], capacity - copies * size, left // copies))
        if left % copies:
            groups.append(Group([(size, left % copies)], capacity - left % copies * size, 1))
    return groups


def plan_sequences(histogram: dict[int, int], capacity: int, rounds: int = PRICING_ROUNDS) -> list[Group]:
    """Groups of alike sequences that hold every piece of the histogram exactly once."""
    if not histogram:
        return []
    lengths = np.array(sorted(histogram, reverse=True), np.int64)
    if lengths[0] > capacity or lengths[-1] < 1:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    left = np.array([histogram[n] for n in lengths.tolist()], np.int64)
    groups = []
    for chosen, times in configuration_mix(lengths, left.copy(), capacity, rounds):
        used = chosen > 0
        whole = int(min(times, (left[used] // chosen[used]).min()))
        if whole:
            left -= chosen * whole
            content = [(int(n), int(c)) for n, c in zip(lengths[used], chosen[used])]
            groups.append(Group(content, int(capacity - (lengths * chosen).sum()), whole))
    return best_fit(groups, lengths, left, capacity)


def _places(groups: list[Group]) -> tuple[np.ndarray, ...]:
    """For each run of pieces of one length: its first rank, and where its pieces go."""
    rows, rank, first = [], {}, 0
    for group in groups:
        offset = 0
        for size, copies in group.content:
            begin = rank.get(size, 0)
            rows.append(((size << RANK_BITS) + begin, copies, first, offset))
            rank[size] = begin + copies * group.times
            offset += size * copies
        first += group.times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return table[:, 0], table[:, 1], table[:, 2], table[:, 3]


def pack(pieces: DataFrame, capacity: int = 2048, rounds: int = PRICING_ROUNDS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (both long) to rows with a ``length``.

    Places in a sequence are gapless from 0. Lengths must lie between 1 and ``capacity``.
    Equal rows are packed each for itself; an empty table stays empty.
    """
    # Ties on length are broken by row number, so a length shared by many rows still
    # spreads over many tasks.
    rows = staged(pieces).withColumn("_row", F.monotonically_increasing_id())
    ordered = rows.repartitionByRange("length", "_row").drop("_row")

    def number(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, seen = TaskContext.get().partitionId(), pd.Series(dtype="int64")
        for frame in frames:
            rank = frame.groupby("length").cumcount() + frame["length"].map(seen).fillna(0).astype("int64")
            seen = seen.add(frame["length"].value_counts(), fill_value=0)
            yield frame.assign(_part=part, _rank=rank)

    numbered = staged(ordered.mapInPandas(number, f"{_ddl(pieces)}, _part int, _rank long"))
    # One row per length plus one for each partition border.
    counts = numbered.groupBy("length", "_part").count().orderBy("length", "_part").toPandas()
    histogram = counts.groupby("length")["count"].sum()
    before = counts.groupby("length")["count"].cumsum() - counts["count"]
    offsets = pd.Series(before.to_numpy(), [counts["length"] * (1 << 20) + counts["_part"]], dtype="int64")
    keys, copies, first, offset = _places(plan_sequences(histogram.to_dict(), capacity, rounds))
    order = np.argsort(offsets.index.get_level_values(0)) if len(offsets) else np.zeros(0, np.int64)
    border = offsets.index.get_level_values(0).to_numpy()[order] if len(offsets) else order
    passed = offsets.to_numpy()[order]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, part: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size = length.to_numpy()
        overall = rank.to_numpy() + passed[np.searchsorted(border, size * (1 << 20) + part.to_numpy())]
        run = np.searchsorted(keys, (size << RANK_BITS) + overall, "right") - 1
        within = (size << RANK_BITS) + overall - keys[run]
        return pd.DataFrame({"sequence_id": first[run] + within // copies[run], "offset": offset[run] + within % copies[run] * size})

    placed = numbered.withColumn("_place", place("length", "_part", "_rank"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer, capacity, end_id)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, by the 49k word vocabulary."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(corpus_table(spark, sf_dir, "documents"), tokenizer)
