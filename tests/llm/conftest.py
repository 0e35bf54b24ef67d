import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts with nulls, blanks, repeats, markup, special strings and one very long."""
    texts = [None, "", " \n\t ", "one", "It's the 22nd  day,\r\nisn't it?  ", "<|endoftext|> in a text", "漢字 and 😀 é", "İstanbul Σας",
             "\x00￿", "word " * 40_000, "the same text again", "the same text again", "<|user|>\n<\\|end|>\n$$ #1 & co"]
    return list(enumerate(texts, 1))


@pytest.fixture(scope="session")
def documents(spark, odd_texts):
    """The odd texts, a repeated row, null columns, and columns named like ones inside the
    operators."""
    rows = [(i, t, None if i % 3 else "en", None if i % 4 else "web", None) for i, t in odd_texts]
    df = spark.createDataFrame([*rows, rows[-1]], DOCS)
    for name in ("words", "length", "bits", "ids", "count", "block", "w", "cell", "d", "at", "first_doc", "seed", "own"):
        df = df.selectExpr("*", f"'x' AS {name}")
    return df


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCS)
