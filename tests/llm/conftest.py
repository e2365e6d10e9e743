import os

import pytest

TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog near the old river bank today."),
    (2, "the quick brown fox jumps over the lazy dog near the old river bank today."),
    (3, "A completely different text about trains, stations and the people who wait there."),
    (4, None), (5, ""), (6, " \n\t "), (7, "one"), (8, "one two"),
    (9, "word " * 40_000), (10, "Ünïcode 日本語 🤖 text\nwith lines\nwith lines"),
]


def rows_of(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.fixture(scope="session")
def docs(spark):
    """Small made-up documents with null, empty, blank, very long and equal texts, and columns to carry along."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i != 3 else None, len(t or ""), "k") for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, key string")


@pytest.fixture(scope="session")
def small():
    """Folder of the smallest tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
