"""Hadoop FileSystem helpers for folder operations that DataFrame readers and writers lack."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on shared storage. ``path`` is fully qualified, including the URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._system = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    def child(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._locate(name))

    def is_partitioned(self) -> bool:
        return len(self._matching("", "*=*")) > 0

    def measure(self, name: str = "") -> tuple[int, int]:
        """Return the non-hidden file count and total size in bytes of a subfolder or file."""
        hadoop_path = self._locate(name)
        is_file = self._system.getFileStatus(hadoop_path).isFile()
        file_count = 1 if is_file else len(self._matching(name, "[^._]*"))
        return file_count, self._system.getContentSummary(hadoop_path).getLength()

    def subfolders(self, name: str, pattern: str = "*") -> list[str]:
        statuses = self._matching(name, pattern)
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._locate(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_path = self._locate(f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._locate(name)
        self._system.mkdirs(target_path.getParent())
        created = not self._system.exists(target_path) and self._system.rename(
            temp_path, target_path
        )
        if not created:
            self._system.delete(temp_path, False)
        return created

    def _matching(self, name: str, pattern: str):
        """Return matching file statuses as a JVM array, so counting them takes one Py4J call."""
        glob = self._new_path(f"{escape_glob(self.child(name))}/{pattern}")
        return self._system.globStatus(glob) or ()

    def _locate(self, name: str):
        return self._new_path(self.child(name))


class OwnedFolder(Folder):
    """A new, uniquely named folder. Only these can be deleted, and only by their creator."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}")
        self._system.mkdirs(self._locate(""))

    def remove(self) -> None:
        self._system.delete(self._locate(""), True)
