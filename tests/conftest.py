"""Shared pytest fixtures."""

from __future__ import annotations

import itertools
import os
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.support import Inbox, TextInbox, start_test_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_test_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def recorded_dir() -> str:
    """Return the directory of recorded tables at scale factor 0.01."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write the edge-case tables to a temporary directory and return its path."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module", params=["recorded_dir", "awkward_dir"])
def data_dir(request):
    """Yield each dataset directory, with backlogs split into one batch per file."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tideline.plans.recording.MAX_BATCH_BYTES", 1)
        yield request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


@pytest.fixture
def new_inbox(spark, tmp_path):
    counter = itertools.count()
    return lambda: Inbox(spark, tmp_path / f"inbox-{next(counter)}")


@pytest.fixture
def new_text_inbox(spark, tmp_path):
    counter = itertools.count()
    return lambda **options: TextInbox(
        spark, tmp_path / f"text-{next(counter)}", **options
    )


@pytest.fixture
def inbox(new_inbox) -> Inbox:
    return new_inbox()
