"""Fixtures for the corpus operator tests."""

import pytest

from riskqueue.llm import frames


@pytest.fixture
def large_lookups(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force the join strategy used when a lookup table is too large to broadcast."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(frames, "HOT_KEYS", 5)
