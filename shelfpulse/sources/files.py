"""I/O for small control files and directory listings on any file system that Spark can access."""

import json
import posixpath
import uuid
from typing import Any

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for Hadoop file system operations that the DataFrame reader and writer do not expose."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()

    def locate(self, path: str) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def names(self, directory: str, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if ``directory`` is missing."""
        fs, hadoop_path = self.locate(directory)
        entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        return sorted(
            name
            for entry in entries
            if (name := entry.getPath().getName()).startswith(prefix)
        )

    def size(self, path: str) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of ``path``."""
        fs, hadoop_path = self.locate(path)
        summary = fs.getContentSummary(hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def read_json(self, path: str) -> Any:
        """Read and parse a small JSON file."""
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file."""
        fs, hadoop_path = self.locate(path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, path: str, content: Any) -> None:
        """Write a small single-line JSON file."""
        self.write_bytes(path, json.dumps(content).encode() + b"\n")

    def publish_json(self, path: str, content: Any) -> None:
        """Create a JSON file atomically, raising ``FileExistsError`` if ``path`` already exists."""
        temp_path = posixpath.join(
            posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}"
        )
        self.write_json(temp_path, content)
        fs, hadoop_path = self.locate(path)
        if fs.exists(hadoop_path) or not fs.rename(self._path(temp_path), hadoop_path):
            raise FileExistsError(path)
