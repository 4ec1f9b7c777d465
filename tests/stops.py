"""Fault injection: crash a job after its files are written but before they are published."""

from contextlib import contextmanager
from unittest import mock

from starloom.sources.tables import TableSpec
from starloom.sources.versions import VersionLog


class SimulatedCrash(Exception):
    """Raised to simulate process termination."""


@contextmanager
def stop_before_publishing(spec: TableSpec):
    original_publish = VersionLog.publish

    def publish_or_crash(log: VersionLog, *args) -> None:
        if log.folder.endswith(f"/{spec.name}"):
            raise SimulatedCrash("stopped by the test")
        original_publish(log, *args)

    with mock.patch.object(VersionLog, "publish", publish_or_crash):
        yield
