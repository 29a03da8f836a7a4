"""File and directory operations on any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A path and its Hadoop file system."""

    def __init__(
        self, path: str, hadoop_path: JavaObject, file_system: JavaObject
    ) -> None:
        self.path = path
        self._hadoop_path = hadoop_path
        self._file_system = file_system
        self._made_here = False

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "Location":
        """Resolve a path or URL using the session's Hadoop configuration."""
        path = str(path).rstrip("/")
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        return cls(
            path,
            hadoop_path,
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()),
        )

    def __truediv__(self, name: str) -> "Location":
        child_path = self._hadoop_path.suffix(f"/{name}")
        return Location(f"{self.path}/{name}", child_path, self._file_system)

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def empty_files(self) -> list[tuple[str, int]]:
        """Recursively list non-hidden zero-byte files as (path, modification time in ms)."""
        results = []
        entries = list(self._file_system.globStatus(self._hadoop_path) or [])
        while entries:
            entry = entries.pop()
            is_dir = entry.isDirectory()
            has_content = not is_dir and entry.getLen()
            if has_content or entry.getPath().getName().startswith(("_", ".")):
                continue
            if is_dir:
                entries.extend(self._file_system.listStatus(entry.getPath()))
            else:
                results.append(
                    (entry.getPath().toString(), entry.getModificationTime())
                )
        return results

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_file(self, content: str | bytes) -> "Location":
        """Create a new file atomically by writing a temporary file and renaming it."""
        self._require_unused()
        temp_path = self._hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        self._rename(temp_path, self._hadoop_path)
        self._made_here = True
        return self

    def create_folder(self) -> "Location":
        """Create a new directory and any missing parents."""
        self._require_unused()
        self._file_system.mkdirs(self._hadoop_path)
        self._made_here = True
        return self

    def move_to(self, target: "Location") -> None:
        """Rename the file or directory."""
        self._rename(self._hadoop_path, target._hadoop_path)

    def discard(self) -> None:
        """Delete the path recursively. Only allowed if this instance created it."""
        if not self._made_here:
            raise PermissionError(f"{self.path} was not created by this run")
        self._file_system.delete(self._hadoop_path, True)

    def _require_unused(self) -> None:
        if self.exists():
            raise FileExistsError(self.path)

    def _rename(self, source: JavaObject, target: JavaObject) -> None:
        if not self._file_system.rename(source, target):
            raise OSError(f"Could not move {source} to {target}")
