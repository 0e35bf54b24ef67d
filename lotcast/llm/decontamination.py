"""Find documents that hold benchmark passages, also with some words replaced.

Spaced seeds hash the words at fixed places of a short span and ignore those between, so a
replaced word spoils only the seeds that look at it. Seeds of documents are joined with the
seeds of the benchmark; each hit fixes how the two texts align, and along that alignment the
words are compared one by one. The masks meet every stretch of 13 words of which 11 agree.
Items too short for a mask are looked up whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.llm.staging import corpus_table, small, staged
from lotcast.llm.words import bind

# Places of a span that a seed looks at.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))
Masks = tuple[tuple[int, ...], ...]
STRETCH = 13
LEAST_EQUAL = 11
# Benchmark seeds up to this number (about 16 bytes each) are sent to every task.
BROADCAST_SEEDS = 2_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-case words of letters and digits; null text has none."""
    found = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.transform(F.array_remove(found, ""), lambda w: F.xxhash64(w))


def seeds(hashes: Column, masks: Masks = MASKS) -> Column:
    """Array of seeds, the masks in turn for each place; (mask, place) of element ``i`` are
    the remainder and quotient of ``i`` by the number of masks."""

    def at(w: Column, place: Column) -> Column:
        return F.array(*[F.when(place + mask[-1] < F.size(w), F.xxhash64(F.lit(k), *[F.get(w, place + m) for m in mask])) for k, mask in enumerate(masks)])

    shortest = min(mask[-1] for mask in masks)
    places = lambda w: F.when(F.size(w) > shortest, F.sequence(F.lit(0), F.size(w) - shortest - 1)).otherwise(F.array().cast("array<int>"))
    return bind(hashes, lambda w: F.flatten(F.transform(places(w), lambda i: at(w, i))))


def _seed_rows(texts: DataFrame, masks: Masks, *keys: str) -> DataFrame:
    rows = texts.select(*keys, F.posexplode(seeds(F.col("w"), masks)).alias("i", "seed")).where("seed is not null")
    return rows.select(*keys, F.floor(F.col("i") / len(masks)).cast("int").alias("at"), (F.col("i") % len(masks)).alias("mask"), "seed")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that share a passage.

    ``doc_id``, ``item_id``, ``n_equal`` (most equal words in a stretch of 13 aligned words,
    11 at least), ``overlap`` (all equal words along the alignment) and ``start`` (word of
    the document where the item would begin; negative if only its end is there). Items of
    fewer than 11 words are reported where all their words follow each other, so a very short
    item is found in many texts; ``n_equal`` tells them apart. Null and empty texts hold
    nothing; repeated rows give one result; other columns are ignored.
    """
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("w")).distinct()
    items = staged(items.withColumn("size", F.size("w")).where("size > 0"))
    covered = min(mask[-1] for mask in MASKS) + 1
    short = sorted(r[0] for r in items.where(F.col("size") < covered).select("size").distinct().collect())
    masks = MASKS + tuple(tuple(range(size)) for size in short)
    # A mask for short items holds one of them whole; longer items don't use it.
    whole = F.element_at(F.array(*[F.lit(len(mask)) for mask in masks]), F.col("mask") + 1) == F.col("size")
    wanted = _seed_rows(items, masks, "item_id", "size").where((F.col("mask") < len(MASKS)) | whole)
    wanted = small(staged(wanted.select("item_id", "size", F.col("at").alias("item_at"), "seed").distinct()), BROADCAST_SEEDS)
    own = docs.select("doc_id", word_hashes(F.col("text")).alias("w"))
    hits = _seed_rows(own, masks, "doc_id").join(wanted, "seed")
    aligned = staged(hits.select("doc_id", "item_id", "size", (F.col("at") - F.col("item_at")).alias("start")).distinct())

    # The words of a document are read again only where a seed has hit.
    places = aligned.groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "size", "start")).alias("places"))
    found = docs.select("doc_id", "text").join(places, "doc_id").select("doc_id", "places", word_hashes(F.col("text")).alias("w"))
    passage = lambda w, p: F.transform(F.sequence(F.lit(0), p["size"] - 1), lambda i: F.get(w, p["start"] + i))
    cut = F.transform("places", lambda p: F.struct(p["item_id"].alias("item_id"), p["size"].alias("size"), p["start"].alias("start"), passage(F.col("w"), p).alias("words")))
    rows = found.select("doc_id", F.explode(cut).alias("p")).select("doc_id", "p.*").join(items.withColumnRenamed("w", "item"), ["item_id", "size"])
    same = F.transform("item", lambda w, i: F.coalesce(F.get("words", i) == w, F.lit(False)).cast("int"))
    rows = rows.select("doc_id", "item_id", "size", "start", same.alias("same"))
    upto = lambda i: F.aggregate(F.slice("same", i + 1, F.lit(STRETCH)), F.lit(0), lambda a, x: a + x)
    last = F.greatest(F.lit(0), F.col("size") - STRETCH)
    equal = F.array_max(F.transform(F.sequence(F.lit(0), last), upto))
    total = F.aggregate("same", F.lit(0), lambda a, x: a + x)
    rows = rows.select("doc_id", "item_id", "size", F.struct(equal.alias("n_equal"), total.alias("overlap"), (-F.col("start")).alias("back")).alias("best"))
    enough = F.col("best.n_equal") >= F.least(F.lit(LEAST_EQUAL), "size")
    best = rows.where(enough).groupBy("doc_id", "item_id").agg(F.max("best").alias("best"))
    return best.select("doc_id", "item_id", "best.n_equal", "best.overlap", (-F.col("best.back")).alias("start"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items they hold."""
    return benchmark_overlaps(corpus_table(spark, sf_dir, "documents"), corpus_table(spark, sf_dir, "benchmark"))
