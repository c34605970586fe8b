"""Small-file operations on any file system Spark is configured for."""

import os
import time
import uuid
from collections.abc import Iterator
from contextlib import suppress

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        """Return the full path of ``name``."""
        return f"{self.path}/{name}" if name else self.path

    def exists(self, name: str = "") -> bool:
        """Return whether ``name`` exists. Checks the folder itself by default."""
        return self._files.exists(self._locate(name))

    def create(self, name: str = "") -> None:
        """Create the folder or a subfolder if the path does not exist."""
        if not self.exists(name):
            self._files.mkdirs(self._locate(name))

    def is_file(self) -> bool:
        """Return whether the path points to a file rather than a folder."""
        return self.exists() and self._files.getFileStatus(self._locate("")).isFile()

    def modified_at(self, name: str) -> float:
        """Return the modification time of ``name`` in epoch seconds."""
        return (
            self._files.getFileStatus(self._locate(name)).getModificationTime() / 1000
        )

    def has_match(self, pattern: str) -> bool:
        """Return whether any path matches the glob ``pattern``."""
        return bool(self._files.globStatus(self._locate(pattern)))

    def subfolders(self, name: str = "") -> list[str]:
        """Return the sorted names of the folders directly under ``name``."""
        entries = (
            self._files.listStatus(self._locate(name)) if self.exists(name) else []
        )
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def file_sizes(self, suffix: str) -> Iterator[int]:
        """Yield the size in bytes of each file ending in ``suffix``. The listing is recursive and lazy."""
        entries = (
            self._files.listFiles(self._locate(""), True) if self.exists() else None
        )
        while entries is not None and entries.hasNext():
            entry = entries.next()
            if entry.getPath().getName().endswith(suffix):
                yield entry.getLen()

    def read_text(self, name: str) -> str:
        """Return the contents of a UTF-8 file."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_once(self, name: str, content: str | bytes) -> bool:
        """Create a file atomically. If ``name`` already exists, leave it unchanged and return False."""
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._locate(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        try:
            # A local rename would overwrite a concurrent writer's file. A hard link, where supported, fails instead.
            if self._files.getUri().getScheme() == "file":
                with suppress(OSError):
                    os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
                    return True
            return not self._files.exists(target_path) and self._files.rename(
                temp_path, target_path
            )
        finally:
            self._files.delete(temp_path, False)

    def date_in_name_order(self, pattern: str) -> None:
        """Set increasing modification times on numbered files matching ``pattern``, so streams read them in order."""
        paths = {
            entry.getPath().getName(): entry.getPath()
            for entry in self._files.globStatus(self._locate(pattern))
        }
        for name in sorted(paths, key=lambda name: (len(name), name)):
            time.sleep(0.001)
            self._files.setTimes(paths[name], time.time_ns() // 1_000_000, -1)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder. The destination must not exist."""
        if self.exists(new_name) or not self._files.rename(
            self._locate(name), self._locate(new_name)
        ):
            raise OSError(
                f"Could not rename {self.path_of(name)} to {self.path_of(new_name)}"
            )

    def remove(self, name: str) -> None:
        """Delete a file, or recursively delete a subfolder."""
        if not name:
            raise ValueError("The folder itself cannot be removed.")
        self._files.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._path_class(self.path_of(name))
