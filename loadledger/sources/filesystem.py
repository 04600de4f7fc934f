"""Manage small control files on any file system Spark is configured for: local, HDFS or an object store."""

import re
import uuid
from functools import cached_property
from pathlib import Path
from typing import Self

from pyspark.sql import SparkSession

# File system calls are I/O-bound, so up to this many folders are processed concurrently.
MAX_CONCURRENT_FOLDERS = 8

_LOCAL_URI = re.compile(r"file:(?://)?(/[^/].*)", re.DOTALL)


class Folder:
    """File system operations on paths relative to a root folder. Handles metadata only, never row data."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._spark = spark

    def path(self, name: str = "") -> str:
        """Return the path of ``name`` for use with Spark's readers and writers."""
        return f"{self.root}/{name}" if name else self.root

    def uri(self) -> str:
        """Return the folder's fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether ``name`` exists as a file or folder."""
        return (
            (self._local / name).exists()
            if self._local
            else self._files.exists(self._at(name))
        )

    def holds_files(self, name: str = "") -> bool:
        """Return whether ``name`` contains any files, searching recursively."""
        return (
            self.exists(name) and self._files.listFiles(self._at(name), True).hasNext()
        )

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of all files under ``name``."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def children(self, name: str = "") -> list[str]:
        """Return the sorted names of the entries directly under ``name``."""
        if not self.exists(name):
            return []
        if self._local and (self._local / name).is_dir():
            return sorted(
                child.name
                for child in (self._local / name).iterdir()
                if not child.match(".*.crc")
            )
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )

    def read_text(self, name: str = "") -> str:
        """Read the entire contents of a UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make(self) -> None:
        """Create the root folder if it does not exist."""
        if self._local:
            self._local.mkdir(parents=True, exist_ok=True)
        else:
            self._files.mkdirs(self._at(""))

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file; see ``create``."""
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. Raise ``FileExistsError`` if it already exists."""
        parent, separator, _ = name.rpartition("/")
        self._write(
            temp_name := f"{parent}{separator}.draft-{uuid.uuid4().hex}", content
        )
        if not self._rename(temp_name, self, name):
            self._files.delete(self._at(temp_name), False)
            raise FileExistsError(self.path(name))

    @cached_property
    def _local(self) -> Path | None:
        """The local path, if any. Without its native library, Hadoop spawns a process per local path it creates."""
        match = _LOCAL_URI.fullmatch(self.root) or _LOCAL_URI.fullmatch(self.uri())
        return Path(match[1]) if match else None

    @cached_property
    def _hadoop_path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _files(self):
        return self._hadoop_path(f"{self.root}/").getFileSystem(
            self._spark._jsc.hadoopConfiguration()
        )

    def _write(self, name: str, content: bytes) -> None:
        if self._local:
            (self._local / name).parent.mkdir(parents=True, exist_ok=True)
            (self._local / name).write_bytes(content)
            return
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _rename(self, name: str, target_folder: "Folder", new_name: str) -> bool:
        if target_folder.exists(new_name):
            return False
        if not (self._local and target_folder._local):
            return self._files.rename(self._at(name), target_folder._at(new_name))
        source_path = self._local / name
        target_path = target_folder._local / new_name
        source_path.rename(target_path)
        if (
            checksum_path := source_path.with_name(f".{source_path.name}.crc")
        ).exists():
            checksum_path.rename(target_path.with_name(f".{target_path.name}.crc"))
        return True

    def _at(self, name: str):
        return self._hadoop_path(self.path(name))


class WorkFolder(Folder):
    """A uniquely named temporary folder. Only the current run writes to it, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.name = uuid.uuid4().hex
        super().__init__(spark, f"{parent}/{self.name}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def move(self, name: str, target_folder: Folder, new_name: str) -> None:
        """Move ``name`` to an existing folder on the same file system, without overwriting."""
        if not self._rename(name, target_folder, new_name):
            raise OSError(
                f"cannot move {self.path(name)} to {target_folder.path(new_name)}"
            )

    def remove(self, name: str = "") -> None:
        """Recursively delete ``name``, or the entire folder by default."""
        self._files.delete(self._at(name), True)
