"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from tickledger.workspace import make_unique_path


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop-compatible file system, selected by its URI scheme."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def address(self) -> str:
        """Return the fully qualified URI, normalized for non-Hadoop libraries."""
        file_system, path = _get_fs_and_path(self)
        return normalize_hadoop_uri(
            file_system.makeQualified(path).toUri().toASCIIString()
        )

    def qualified(self) -> str:
        """Return the fully qualified path as it appears in Spark's file listings."""
        file_system, path = _get_fs_and_path(self)
        return file_system.makeQualified(path).toString()

    def on_disk(self) -> str | None:
        """Return the OS path if the folder is on a local or mounted disk, otherwise None."""
        scheme, _, path = self.qualified().partition(":")
        return path if scheme == "file" and not path.startswith("//") else None

    def without_globs(self) -> str:
        """Return the path with glob characters escaped so that Spark readers treat it literally."""
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = _get_fs_and_path(self)
        return file_system.exists(path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        file_system, path = _get_fs_and_path(self)
        file_system.mkdirs(path)

    def names(self) -> list[str]:
        """Return the names of the folder's direct children, or an empty list if it does not exist."""
        file_system, path = _get_fs_and_path(self)
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        return [entry.getPath().getName() for entry in entries]

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder."""
        (self / name).write_text("")

    def write_text(self, text: str) -> None:
        """Write a small text file at this path."""
        file_system, path = _get_fs_and_path(self)
        with closing(file_system.create(path)) as stream:
            stream.write(text.encode())


def normalize_hadoop_uri(uri: str) -> str:
    """Percent-encode a Hadoop URI and map `s3a:` to `s3:` for use with other libraries."""
    return re.sub(r"^s3a:", "s3:", quote(uri, safe=string.punctuation))


@contextmanager
def staging_folder(spark: SparkSession, purpose: str) -> Iterator[Folder]:
    """Yield a new staging folder in the shared workspace. It is deleted on success and kept on failure."""
    folder = Folder(spark, make_unique_path(spark, purpose))
    folder.create()
    yield folder
    file_system, path = _get_fs_and_path(folder)
    file_system.delete(path, True)


def _get_fs_and_path(folder: Folder) -> tuple[JavaObject, JavaObject]:
    path = folder.spark._jvm.org.apache.hadoop.fs.Path(folder.path)
    return path.getFileSystem(folder.spark._jsc.hadoopConfiguration()), path
