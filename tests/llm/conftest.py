"""Fixture for the smallest sample corpus, used by tests that compare against a brute-force reference."""

from __future__ import annotations

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def small_corpus_dir(sample_dir: str) -> str:
    """Return the path to a dataset of about two hundred documents."""
    return str(Path(sample_dir).with_name("sf0.001"))
