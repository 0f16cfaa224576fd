import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))

#: Rows with the oddities that every operator has to take.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "One line only",
    "\n\n",
    "é" * 50 + "\nÉ ñ ß 漢字 🙂    end",
    "the same long line of many words\nrest a",
    "  The same long line of many words\t\nrest b",
    "THE SAME long line of many words\nrest c\nthe same long line of many words",
    "thesamelonglineofmanywords resta",
    "word " * 30_000,
    "a\x00b \x7f\x1c end",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Small documents with nulls, ties, a very long text and clashing extra columns."""
    rows = [(k, text, "en", "s", len(text or ""), "x", k) for k, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, rank string, n_words int"
    )


@pytest.fixture(scope="session")
def texts():
    return lambda frame: [(r[0], r[1]) for r in frame.select("doc_id", "text").collect()]
