"""Basic file operations for any file system that Spark supports.

Caller-supplied paths are never deleted; only the scratch directories created here are removed.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = "\\*?[]{}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return "".join(
        f"\\{character}" if character in _GLOB_CHARACTERS else character
        for character in path
    )


class Storage:
    """List directories and read or write small text files using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Qualify the path with its scheme and authority, so it resolves identically across libraries and hosts."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def find(self, directory: str, pattern: str) -> list[str]:
        """Return the paths under ``directory`` that match the glob ``pattern``, sorted and relative to it."""
        fs, hadoop_path = self._resolve(f"{escape_glob(directory)}/{pattern}")
        depth = pattern.count("/") + 1
        matches = fs.globStatus(hadoop_path) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def find_last(self, directory: str, pattern: str) -> str | None:
        """Return the last name in ``directory`` matching the glob ``pattern``, without fetching others from the JVM."""
        fs, hadoop_path = self._resolve(f"{escape_glob(directory)}/{pattern}")
        matches = fs.globStatus(hadoop_path)
        return matches[-1].getPath().getName() if matches else None

    def write_text(self, path: str, text: str = "") -> None:
        """Write ``text`` to a new file. Raises an error if the file already exists."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def scratch_folder(self, parent: str, prefix: str) -> str:
        """Create a directory under ``parent`` that is deleted when the application exits."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a directory under ``parent`` that is deleted when the ``with`` block exits."""
        path = self.scratch_folder(parent, prefix)
        try:
            yield path
        finally:
            fs, hadoop_path = self._resolve(path)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)
