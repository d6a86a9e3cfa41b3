"""Folder operations using the Hadoop FileSystem that Spark resolves for a path."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on shared storage. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(name))
        )

    def size(self, name: str = "") -> int:
        return self._fs.getContentSummary(self._at(name)).getLength()

    def make(self, name: str = "") -> None:
        """Create a subfolder if it is missing."""
        if not self.exists(name):
            self._fs.mkdirs(self._at(name))
            self._made.add(name)

    def date_in_name_order(self) -> None:
        """Set increasing modification times so a file stream reads the entries in name order."""
        start_ms = int(time.time() * 1000)
        # Sort shorter names first so that part-100000 follows part-99999.
        for index, name in enumerate(sorted(self.names(), key=len)):
            self._fs.setTimes(self._at(name), start_ms + index, -1)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        with self.publishing(name) as temp_path:
            stream = self._fs.create(self._hadoop_path(temp_path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a hidden temporary path to write to, and rename it to ``name`` on success.

        Readers never see a partial write. An existing entry is never overwritten.
        """
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self._made.add(temp_name)
        try:
            yield self / temp_name
            if self.exists(name):
                raise FileExistsError(f"{self / name} already exists")
            if not self._fs.rename(self._at(temp_name), self._at(name)):
                raise OSError(f"could not publish {self / name}")
            self._made.add(name)
        finally:
            self.discard(temp_name)

    def discard(self, name: str) -> None:
        """Delete an entry only if this instance created it."""
        if name in self._made:
            self._fs.delete(self._at(name), True)
            self._made.remove(name)

    def discard_at_exit(self, name: str) -> None:
        """Like ``discard``, but deferred until the application exits."""
        if name in self._made:
            self._fs.deleteOnExit(self._at(name))
