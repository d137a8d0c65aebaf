"""Fixtures that force small corpora through the large-data code paths."""

import pytest

from lotatlas.llm import linking, salting


@pytest.fixture
def salted(as_if_large, monkeypatch):
    """Force salting by disabling the small-table shortcut and lowering the hot-key thresholds."""
    monkeypatch.setattr(salting, "SMALL_TABLE_BYTES", -1)
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(linking, "TILE_ROWS", 4)
