"""A tree of hashes over a corpus, with a proof for every document.

Each document is a leaf. The leaves of a source stand in order of ``doc_id``; every three
neighbours become one node, again and again, up to the source's root, and the sources' roots
form a tree of their own. Whoever knows the top root can check one document with its proof.

No document is sorted. The ids of a source are bits of 64-bit words, merged from all tasks,
and counts of the bits before each word, kept for groups of words on several levels, give the
place of an id with one lookup. Documents then go straight to their slot in an array of
neighbours, which is reduced by several levels at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lotcast.llm.staging import corpus_table, numbered, staged, written

RUN = 3  # neighbours that become one node
LEVELS = 7  # reduced at once
WIDTH = RUN**LEVELS
DIRECTORY_BITS = 16  # a group of the directory covers so many bits of the groups below it
PROOF = "array<struct<before string, after string>>"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf(text: Column | None = None) -> Column:
    """Digest of a document's five columns, or of them with another text. Each value stands
    behind its number of bytes, and a null is a dash, so different rows never look alike."""
    values = [text if text is not None and name == "text" else F.col(name) for name in FIELDS]
    values = [v.cast("string") for v in values]
    framed = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*framed), 256)


def _low_bits(of: Column) -> Column:
    """The bits of a word below an id's own."""
    return F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), of.bitwiseAND(63).cast("int")))


def _places(counts: DataFrame, bits: int = 58) -> DataFrame:
    """``tree``, ``at``, ids of the tree before ``at``, and ids of the whole tree."""
    ordered = F.sum("n").over(Window.partitionBy("tree", "group").orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
    inside = counts.withColumn("group", F.shiftright("at", DIRECTORY_BITS) if bits > DIRECTORY_BITS else F.lit(0))
    counted = inside.withColumn("before", F.coalesce(ordered, F.lit(0)))
    if bits <= DIRECTORY_BITS:
        return counted.select("tree", "at", "before", F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    above = _places(inside.groupBy("tree", F.col("group").alias("at")).agg(F.sum("n").alias("n")), bits - DIRECTORY_BITS)
    above = above.select("tree", F.col("at").alias("group"), F.col("before").alias("base"), "size")
    return counted.join(above, ["tree", "group"]).select("tree", "at", (F.col("before") + F.col("base")).alias("before"), "size")


def id_ranks(ids: DataFrame) -> DataFrame:
    """Index over rows of ``tree`` and ``id``: for each 64 ids in a row with one of them
    present, ``at``, the ids present as ``bits``, those of the tree ``before`` it, and the tree's
    ``size``. Equal ids count once."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("id").bitwiseAND(63).cast("int"))
    words = staged(ids.groupBy("tree", F.shiftright("id", 6).alias("at")).agg(F.bit_or(bit).alias("bits")))
    return words.join(_places(words.select("tree", "at", F.bit_count("bits").cast("long").alias("n"))), ["tree", "at"])


def _node(children: list[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def _levels(slots: np.ndarray, digests: list[str], size: int) -> list[list[str]]:
    """The nodes of an array of neighbours, level by level. Of digests that claim one slot,
    the smallest has it."""
    held: dict[int, str] = {}
    for slot, digest in zip(slots.tolist(), digests):
        if slot not in held or digest < held[slot]:
            held[slot] = digest
    levels = [[held[slot] for slot in range(len(held))]]
    left = size
    while left > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([_node(below[i : i + RUN]) for i in range(0, len(below), RUN)])
        left = -(-left // RUN)
    return levels


@F.pandas_udf(StringType())
def _top(slots: pd.Series, digests: pd.Series, size: pd.Series) -> pd.Series:
    return pd.Series([_levels(s, d.tolist(), n)[-1][0] for s, d, n in zip(slots, digests, size)], dtype=object)


def _arrays(nodes: DataFrame, *kept: str) -> DataFrame:
    """Neighbours together: one row for each WIDTH places of a tree. Equal rows become one
    before they are shuffled."""
    members = F.struct((F.col("place") % WIDTH).cast("int").alias("slot"), "digest", *kept)
    return nodes.groupBy("tree", F.expr(f"place div {WIDTH}").alias("above"), "size").agg(F.collect_set(members).alias("members"))


def _proved(arrays: DataFrame, proofs: DataFrame, kept: str = "") -> DataFrame:
    """One row per member of the arrays with its proof up to the top root."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                members = one.column("members").flatten()
                slots = members.field("slot").to_numpy()
                levels = _levels(slots, members.field("digest").to_pylist(), one.column("size")[0].as_py())
                upper = one.column("proof")[0].as_py()
                before, after = [], []
                for slot in slots.tolist():
                    for nodes in levels[:-1]:
                        first = slot - slot % RUN
                        before.append("".join(nodes[first:slot]))
                        after.append("".join(nodes[slot + 1 : first + RUN]))
                        slot //= RUN
                    before += [s["before"] for s in upper]
                    after += [s["after"] for s in upper]
                steps = len(levels) - 1 + len(upper)
                edges = pa.array(np.arange(len(slots) + 1) * steps, pa.int32())
                proof = pa.ListArray.from_arrays(edges, pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"]))
                same = {n: pa.repeat(one.column(n)[0], len(slots)) for n in ("tree", "above", "subroot", "root")}
                yield pa.RecordBatch.from_arrays([*same.values(), members, proof], [*same, "member", "proof"])

    member = f"struct<slot int, digest string{kept}>"
    both = arrays.join(proofs.withColumnRenamed("place", "above"), ["tree", "above"])
    both = both.select("tree", "above", "subroot", "root", "size", "members", "proof")
    rows = both.mapInArrow(expand, f"tree string, above long, subroot string, root string, member {member}, proof {PROOF}")
    place = (F.col("above") * WIDTH + F.col("member.slot")).alias("place")
    return rows.select("tree", place, "subroot", "root", "proof", "member.*").drop("slot")


def _above(arrays: DataFrame) -> DataFrame:
    """The nodes that the arrays reduce to."""
    top = _top("members.slot", "members.digest", "size")
    return staged(arrays.select("tree", F.col("above").alias("place"), F.ceil(F.col("size") / WIDTH).alias("size"), top.alias("digest")))


def _climb(nodes: DataFrame) -> DataFrame:
    """``tree``, ``place``, ``subroot``, ``root`` and ``proof`` of staged nodes."""
    if not nodes.where("size > 1").isEmpty():
        arrays = staged(_arrays(nodes))
        return _proved(arrays, _climb(_above(arrays))).drop("digest")
    if nodes.where("tree > ''").isEmpty():  # the top root alone
        return nodes.select("tree", "place", F.lit("").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    roots = numbered(nodes.select("tree", "digest"), [F.asc("tree")], "place")
    forest = roots.select(F.lit("").alias("tree"), "place", F.lit(nodes.count()).cast("long").alias("size"), "digest")
    found = _climb(staged(forest)).select("place", "root", "proof").join(roots, "place")
    return found.select("tree", F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "proof")


def document_proofs(docs: DataFrame, **further: Column) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` of each document, and further
    columns computed from it.

    ``proof`` holds, for each level from the leaf to the top root, the digests before and after
    the document's own node. A source's null name comes before all names, and a null ``doc_id``
    before all ids. Rows equal in all five columns (and the further ones) are one leaf and are
    returned once. Of different rows with one source and ``doc_id`` the tree holds the one with
    the smallest leaf; the others get the same proof, which fails for them. Other columns are
    ignored; an empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("1"), "source"), F.lit("0")).alias("tree")
    known = F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id")
    ranks = id_ranks(docs.select(tree, known))
    leaves = docs.select(tree, known, "doc_id", leaf().alias("digest"), *[v.alias(n) for n, v in further.items()])
    place = F.col("before") + F.bit_count(F.col("bits").bitwiseAND(_low_bits(F.col("id"))))
    placed = leaves.withColumn("at", F.shiftright("id", 6)).join(ranks, ["tree", "at"]).withColumn("place", place)
    arrays = written(_arrays(placed, "doc_id", *further), "manifest")
    kept = "".join(f", {f.name} {f.dataType.simpleString()}" for f in placed.select("doc_id", *further).schema)
    proved = _proved(arrays, _climb(_above(arrays)), kept)
    return proved.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof", *further)


def folded(digest: Column, proof: Column) -> Column:
    """The top root that a leaf and a proof lead to."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def checked_documents(docs: DataFrame, received: Column) -> DataFrame:
    """Proofs of all documents, and whether each still verifies with the text as received."""
    proofs = document_proofs(docs, received=leaf(received))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    found = proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded(F.col("received"), F.col("proof")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def tampered_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check all documents after the line breaks were deleted from those whose id has an even
    checksum."""
    hit = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    received = F.when(hit, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return checked_documents(corpus_table(spark, sf_dir, "documents"), received)
