"""Shared pytest fixtures: a session-scoped SparkSession with scratch cleanup on teardown."""

import os

import pytest
from tests.support.sessions import start_test_session
from tuneloom.workspace import cleanup_scratch


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    yield start_test_session(tmp_path_factory.mktemp("spark"))
    cleanup_scratch()
