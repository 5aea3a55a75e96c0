"""Fixtures for the text operator tests."""

import pytest

from tablewright.llm.jobs import default_tokenizer


@pytest.fixture(scope="session")
def docs(frame):
    """Return a factory for (id, text) documents, with extra columns to expose name collisions."""
    colliding_columns = "score ids word family kept position labels document parent copies row _rank".split()

    def build_docs(*rows, source="site"):
        df = frame("doc_id BIGINT, text STRING", *rows)
        return df.selectExpr(
            "*",
            f"'{source}' source",
            *(f"'extra' {name}" for name in colliding_columns),
        )

    return build_docs


@pytest.fixture(scope="session")
def tokenizer():
    return default_tokenizer()
