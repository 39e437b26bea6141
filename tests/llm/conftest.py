import os

import pytest


@pytest.fixture(scope="session")
def tokenizer() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls, blanks, repeats, a clashing column name, one long text."""
    rows = [(1, "The cat sat on the mat, again and again, all day long today.", "en", "a"), (1, None, "en", "b"), (None, "", None, None),
            (2, "The cat sat on the mat, again and again, all day long today.", "en", "a"), (3, " \n\t ", None, "x"),
            (3, "12 34 !!", "en", "x"), (4, "long wörd " * 30_000, "de", "x"), (5, "x", "en", "x"), (5, "x", "en", "x")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, node string")
