import os

import pytest


@pytest.fixture(scope="session")
def bpe():
    """A byte-level tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents for the tests: null, empty, blank and long texts, copies and repeated rows."""
    base = " ".join(f"word{i}" for i in range(60))
    texts = [
        base,
        base.upper(),
        base.replace("word30", "other"),
        " ".join(f"thing{i}" for i in range(40)),
        None,
        "",
        " \n\t ",
        "short text",
        "short  TEXT",
        "again and again and again " * 30,
        "x" * 20_000 + " end",
        "Ärger über Öl, 日本語 é  <|endoftext|> !",
    ]
    rows = [(i, t, ["a", None, "b"][i % 3], i * 2) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, source string, slot long")


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")
