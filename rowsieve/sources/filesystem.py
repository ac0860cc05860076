"""File and folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the total size in bytes of all files under the path or glob pattern."""
        entries = self._fs.globStatus(self._path) or []
        return sum(
            self._fs.getContentSummary(entry.getPath()).getLength() for entry in entries
        )

    def require_absent(self) -> None:
        """Raise ``FileExistsError`` if the path exists, to prevent overwriting it."""
        if self.exists():
            raise FileExistsError(f"{self} already exists")

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        """Read a small text file into memory."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file; fails if it exists."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file; fails if it exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename_to(self, target: Location) -> None:
        """Rename in a single operation; fails if the target exists."""
        target.require_absent()
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")
        # If the target was created concurrently, Hadoop moves the source into it without failing.
        if self._fs.exists(target._path.suffix(f"/{self._path.getName()}")):
            raise FileExistsError(f"{target} already exists")
