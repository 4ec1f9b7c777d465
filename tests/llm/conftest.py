"""Fixtures for the corpus operator tests."""

import pytest


@pytest.fixture
def no_python_tasks(spark, monkeypatch):
    """Fail any task that tries to start a Python worker."""
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "/no/python/here")
