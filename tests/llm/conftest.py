import pytest

from tideline.llm.vocabulary import Vocabulary


@pytest.fixture(autouse=True)
def small_units_of_work(monkeypatch):
    """Lower the size thresholds so that small test inputs are partitioned like large ones."""
    monkeypatch.setattr("tideline.llm.blocks.BLOCK_BYTES", 1)
    monkeypatch.setattr("tideline.llm.frames.SMALL_TABLE_ROWS", 200)


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()
