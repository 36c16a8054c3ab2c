"""Shared fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    """Path to the public tokenizer vocabulary files."""
    return Path(os.environ["TOKENIZER_DIR"])
