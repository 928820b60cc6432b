"""Fixture that runs a test with both broadcast joins (small corpus) and shuffle joins (large corpus)."""

import pytest

from tradeloom.llm import documents


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(documents, "BROADCAST_BYTES", -1)
