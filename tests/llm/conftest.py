"""Fixtures for the corpus operator tests."""

import pytest

from tillhouse.llm import corpus


@pytest.fixture
def without_broadcasts(configure, monkeypatch) -> None:
    """Disable broadcast joins to simulate a corpus whose lookup tables are all too large to broadcast."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", -1)
