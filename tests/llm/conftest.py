"""Fixtures for the edge-case corpus and the tokenizer files."""

import os

import pytest

from tests.llm.support import DOCUMENTS_SCHEMA, make_edge_case_documents, table


@pytest.fixture(scope="session")
def odd_docs(spark):
    return table(spark, make_edge_case_documents(), DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "set TOKENIZER_DIR to the folder of the tokenizer files"
    )
