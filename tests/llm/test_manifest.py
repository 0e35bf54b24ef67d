"""The corpus manifest against a plain tree built on the driver."""

import hashlib

from pyspark.sql import functions as F

from lotcast.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc, source, lang, n_chars, text):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, source, lang, n_chars, text)])


def tree(nodes):
    """The root, and for each node the siblings on its way up."""
    ways, spots = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, spots):
            first = i - i % 3
            way.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + 3])))
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        spots = [i // 3 for i in spots]
    return nodes[0], ways


def expected(rows):
    """Rows (doc_id, source, lang, n_chars, text) without equal ids in a source."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources}
    below = {s: tree([leaf(*r) for r in trees[s]]) for s in sources}
    root, above = tree([below[s][0] for s in sources])
    for source, upper in zip(sources, above):
        subroot, ways = below[source]
        for row, way in zip(trees[source], ways):
            yield row[0], (leaf(*row), subroot, root, [*way, *upper])


def fold(node, way):
    for before, after in way:
        node = digest(before, node, after)
    return node


def made_up_rows():
    """Sources of one, a few and thousands of documents; scattered, negative and huge ids; nulls."""
    ids = [*range(0, 9000, 3), *range(-200, 0, 7), 1 << 40, -(1 << 62), (1 << 63) - 1]
    rows = [(i, "web", "en", 5, f"text {i}\nline") for i in ids]
    rows += [(1, None, None, None, None), (2, None, "en", 0, ""), (20_003, "", "en", 3, "a\nb"), (4, "é", "fr", 9, "\n" * 9), (5, "zz", None, None, "x")]
    return [*rows, *[(i, "news", "de", 1, "same text") for i in (7, 70, 700, 7000)]]


def test_proofs_equal_a_plain_tree(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows[::-1], "doc_id long, source string, lang string, n_chars long, text string")
    docs = docs.selectExpr("*", "'x' AS tree", "'x' AS at", "'x' AS place", "'x' AS leaf", "'x' AS size")
    # One repeated row is one leaf.
    found = manifest.document_proofs(docs.unionByName(docs.where("doc_id = 7"))).collect()
    want = dict(expected(rows))
    assert len(found) == len(rows)
    for row in found:
        assert (row.leaf, row.subroot, row.root, [tuple(s) for s in row.proof]) == want[row.doc_id]


def test_changed_texts_do_not_verify(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    received = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    want = dict(expected(rows))
    given = {r[0]: r for r in rows}
    for row in manifest.checked_documents(docs, received).collect():
        own, _, root, way = want[row.doc_id]
        *head, text = given[row.doc_id]
        if text and row.doc_id % 2 == 0:
            text = text.replace("\n", "")
        assert row.folded_root == fold(leaf(*head, text), way)
        assert row.verified == (text == given[row.doc_id][-1]) == (row.folded_root == root)
        assert row.proof_sha256 == digest(*[s for step in way for s in step]) and row.leaf == own


def test_rows_that_share_an_id_and_null_ids(spark):
    """Made-up conflict: the manifest holds one of two texts with one id."""
    rows = [(1, "a", "en", 1, "x"), (1, "a", "en", 1, "y"), (2, "a", "en", 1, "z"), (None, "a", "en", 1, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    found = manifest.checked_documents(docs, F.col("text")).collect()
    held = min(leaf(*rows[0]), leaf(*rows[1]))
    assert {r.leaf: r.verified for r in found} == {leaf(*r): leaf(*r) == held or r[0] != 1 for r in rows}
    assert {r.root for r in found} == {digest(leaf(*rows[3]), held, leaf(*rows[2]))}


def test_one_document_and_none(spark, no_documents):
    one = spark.createDataFrame([(9, "s", "en", 1, "t")], no_documents.selectExpr("doc_id", "source", "lang", "n_chars", "text").schema)
    row = manifest.checked_documents(one, F.col("text")).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == digest("")
    assert manifest.checked_documents(no_documents, F.col("text")).count() == 0
