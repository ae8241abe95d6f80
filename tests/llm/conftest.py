"""Fixtures for the LLM tests. `TOKENIZER_DIR` points to the directory of tokenizer files."""

import os

import pytest

from staymart.llm.corpus import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
