"""Small documents, made up for the tests, with what real corpora also hold: nulls, copies and odd text."""

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from conftest_rows import ROWS

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

@pytest.fixture(scope="session")
def docs(spark):
    """The rows above, with more columns whose names the operators may use themselves."""
    more = ["n_shingles", "node", "_id", "_text", "_gone", "toxic", "length", "start"]
    rows = [(i, t, None, *range(len(more))) for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, " + ", ".join(f"{c} long" for c in more))


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
