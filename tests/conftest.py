"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` data sets (and
``odd``, a small copy with nulls, repeated rows and repeated keys) comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os

import pytest

from ledgerline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="ledgerline-tests", shuffle_partitions=8)
    yield session
    session.stop()


def _data_dir() -> str:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.skip("TEST_DATA_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables_dir(request) -> str:
    """Each table-backed test runs on a regular and on an odd data set."""
    return os.path.join(_data_dir(), request.param)
