"""A versioned commit log that publishes data through renames on any Hadoop file system."""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

Move = tuple[str, str]


class ConcurrentWrite(RuntimeError):
    """Raised when another writer has published a version since this writer read the log."""


class VersionLog:
    """The commit log for ``name`` under ``root``, with its current version ``number`` and ``latest`` record (or None).

    A record is written ahead of its renames and marked complete after them. Opening the log
    completes any pending renames from an interrupted job. All other paths are relative to ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.root, self.folder = root, f"_state/{name}"
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())
        latest_file = max(self.entries(f"{self.folder}/versions"), default=None)
        self.number = int(latest_file.partition(".")[0]) if latest_file else 0
        self.latest: dict | None = (
            self._read(f"{self.folder}/versions/{latest_file}") if latest_file else None
        )
        if latest_file and latest_file.endswith(".pending"):
            self._finish()

    def publish(self, record: dict, moves: Sequence[Move] = ()) -> None:
        """Commit ``record`` as the next version, then rename each source to its destination."""
        record = record | {"moves": moves}
        temp_path = f"{self.folder}/draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_path), False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        next_path = self._record(self.number + 1)
        if self.exists(f"{next_path}.json") or not self._move(
            temp_path, f"{next_path}.pending"
        ):
            raise ConcurrentWrite(
                f"{self.root}/{self.folder} was changed by another writer."
            )
        self.number, self.latest = self.number + 1, record
        self._finish()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._at(path))

    def location(self, path: str) -> str:
        """Return the fully qualified URI of ``path``."""
        return self._files.makeQualified(self._at(path)).toString()

    def entries(self, folder: str) -> list[str]:
        """List the names in ``folder``, excluding those that Spark treats as hidden."""
        statuses = (
            self._files.listStatus(self._at(folder)) if self.exists(folder) else []
        )
        return [
            name
            for name in (status.getPath().getName() for status in statuses)
            if not name.startswith(("_", "."))
        ]

    def _finish(self) -> None:
        for source, destination in self.latest["moves"]:
            if not self._move(source, destination) and not self.exists(destination):
                raise OSError(f"Cannot move {source} to {destination} in {self.root}.")
        self._move(
            f"{self._record(self.number)}.pending", f"{self._record(self.number)}.json"
        )

    def _move(self, source: str, destination: str) -> bool:
        """Rename ``source`` unless ``destination`` exists, and return whether it was renamed."""
        destination_path = self._at(destination)
        self._files.mkdirs(destination_path.getParent())
        return not self._files.exists(destination_path) and self._files.rename(
            self._at(source), destination_path
        )

    def _read(self, path: str) -> dict:
        stream = self._files.open(self._at(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _record(self, version: int) -> str:
        return f"{self.folder}/versions/{version:010d}"

    def _at(self, path: str):
        return self._hadoop_path(f"{self.root}/{path}")
