"""Small document tables made up for the tests."""

import os

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    def build(texts, **more):
        """One document per text, numbered from 0, with any further columns."""
        names = ["doc_id", "text", *more]
        schema = ", ".join(["doc_id long", "text string", *(f"`{name}` string" for name in more)])
        rows = [(i, text, *(values[i] for values in more.values())) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, schema) if rows else spark.createDataFrame([], schema)

    return build


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
