"""Direct file I/O on shared storage from within Spark tasks."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from starloom.files import Folder


@dataclass(frozen=True)
class TaskFolder:
    """A directory identified by a fully qualified URI on any file system that Arrow supports."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> TaskFolder:
        return cls(Folder(spark, path).uri())

    @classmethod
    def new(cls, spark: SparkSession, path: str) -> TaskFolder:
        """Return an output directory, which must be empty or absent to avoid overwriting data."""
        if Folder(spark, path).names():
            raise FileExistsError(f"{path} is not empty")
        return cls.at(spark, path)

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def _locate(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(
            quote(re.sub(r"\As3a:", "s3:", self.uri), safe=":/@")
        )

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write a file atomically. A retried task overwrites its previous output."""
        fs, root = self._locate()
        fs.create_dir(root)
        temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        fs.move(temp_path, f"{root}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        fs, root = self._locate()
        return fs.open_input_file(f"{root}/{name}")

    def read(self, name: str) -> bytes:
        with self.open(name) as stream:
            return stream.read()
