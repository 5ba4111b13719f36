import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def documents(spark):
    """A few documents made up for the tests: copies, near copies, nulls, repeated rows and odd texts."""
    base = " ".join(f"word{i}" for i in range(60))
    rows = [(1, base, "en", "b"), (2, base, "en", "b"), (3, base.replace("word30", "other"), "en", None),
            (4, "", "en", "a"), (5, None, None, "a"), (6, " \n\t ", None, None), (7, "ééé ñ 12,5!", "fr", "c"),
            (7, "ééé ñ 12,5!", "fr", "c"), (8, "one two", None, "c"), (None, "one two three", "en", "a"),
            (9, f"{base}\nshort line\nunique tail of nine", "en", "b"), (10, "short line\n\nzz " + "long " * 3000, "en", "b"),
            (11, "don't  stop\n\n  <|endoftext|> now ", "en", "a")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)
