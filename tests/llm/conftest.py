"""Fixtures for the text corpus tests: a local session and small tables built in the tests."""

from __future__ import annotations

import tempfile

import pytest

from panelkit.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores="4", shuffle_partitions=4, app_name="panelkit-llm-tests")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelkit-llm-tests-"))
    return s


@pytest.fixture(scope="session")
def table(spark):
    """A table of documents from (doc_id, text) pairs, with columns whose names might clash."""
    def build(rows):
        return spark.createDataFrame(
            [(i, t, "x", 1, 2.0) for i, t in rows],
            "doc_id bigint, text string, kept string, n_words int, score double")
    return build
