from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def documents(spark):
    """Documents made up for a test, from texts."""
    def make(texts, first=0):
        return spark.createDataFrame([(i + first, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return make
